"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    posexplode,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tillhouse.llm.arrays import slice_by_bytes
from tillhouse.operators.skew import salted_join
from tillhouse.session import materialize

BROADCAST_BYTES_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
SLICE_BYTES = 2**20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow kernel to whole texts in slices of about `slice_bytes` to bound its memory usage."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in slice_by_bytes(batch, slice_bytes):
                yield kernel(batch[span])

    return apply_kernel(texts)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookups(
    df: DataFrame, name: str, keys: Column, lookup: DataFrame
) -> DataFrame:
    """Look up each element of the `keys` array in a key-value table and add the values as array column `name`.

    Any existing column of that name is replaced, and missing keys map to null. The lookup table can be any size. Key
    arrays are deduplicated before the join, hot keys and hot arrays are salted, and no group is larger than one array.
    """
    keyed_df = df.select(F.struct("*").alias("row"), keys.alias("keys")).withColumn(
        "list", digest(to_json("keys"))
    )
    distinct_arrays = materialize(keyed_df.select("list", "keys").distinct())
    exploded = distinct_arrays.select("list", posexplode("keys").alias("place", "key"))
    values = sort_array(collect_list(F.struct("place", "value")))["value"]
    values_df = (
        salted_join(exploded, lookup.toDF("key", "value"), "key")
        .groupBy("list")
        .agg(values.alias("values"))
    )
    row = col("row").withField(name, coalesce("values", array()))
    return (
        salted_join(keyed_df.drop("keys"), values_df, "list")
        .select(row.alias("row"))
        .select("row.*")
    )


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a fixed-size join key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    Its size as JSON text must not exceed `spark.tillhouse.broadcastBytes` (32 MiB by default).
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits, to avoid shuffling the texts joined to it."""
    return broadcast(df) if fits_broadcast(df) else df


def deduplicate_by_key(df: DataFrame, key: str, priority: Column) -> DataFrame:
    """Keep the row with the highest `priority` for each key. All rows with a null key are kept.

    If there are no duplicates, only the keys are shuffled. Otherwise each task deduplicates locally before the shuffle.
    """
    keys = df.select(column(key).alias("key")).dropna()
    if keys.groupBy("key").count().where("count > 1").isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    row_hash = xxhash64(to_json(F.struct("*")))
    window = Window.partitionBy(column(key)).orderBy(priority.desc(), row_hash)
    ranked = df.where(column(key).isNotNull()).withColumn(
        rank_col, row_number().over(window)
    )
    return (
        ranked.where(col(rank_col) == 1)
        .drop(rank_col)
        .union(df.where(column(key).isNull()))
    )


def uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52
