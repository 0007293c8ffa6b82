"""Store segmentation by store size, average sales and holiday sales ratio."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import mean_from_total
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.session import run_concurrently, materialize

FEATURES = ["store_size", "avg_sales", "holiday_ratio"]
MAX_ITERATIONS = 100


def store_profiles(sales: DataFrame, store_master: DataFrame) -> DataFrame:
    """Compute `FEATURES` per store, keeping stores with no null features and positive average sales."""
    holiday_sales = when(col("isholiday"), col("weekly_sales"))
    averages = sales.groupBy("store").agg(
        mean_from_total(F.sum("weekly_sales"), count("weekly_sales")).alias(
            "avg_sales"
        ),
        mean_from_total(F.sum(holiday_sales), count(holiday_sales)).alias(
            "holiday_sales"
        ),
    )
    return (
        with_store_attributes(averages.where("avg_sales > 0"), store_master)
        .withColumn("holiday_ratio", try_divide("holiday_sales", "avg_sales"))
        .select("store", *FEATURES)
        .where(all_not_null(*FEATURES))
    )


def segment_stores(
    sales: DataFrame, store_master: DataFrame, n_clusters: int = 3, n_init: int = 4
) -> DataFrame:
    """Return the store profiles with a zero-based `cluster_no`, assigned by k-means on the standardised features.

    K-means can converge to a poor local optimum, so it runs with `n_init` seeds and the lowest-cost model is kept.
    """
    profiles = materialize(store_profiles(sales, store_master))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="measured").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="measured", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct stores than clusters.
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            solver="row",
            predictionCol="cluster_no",
        )
        return k_means.fit(scaled)

    best_model = min(
        run_concurrently(sales.sparkSession, fit, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*profiles.columns, "cluster_no")
