"""Exact Jaccard similarity self-join on word shingles, using blocked matrix multiplication.

The incidence matrix has one row per document and one column per shingle. Multiplying it by its transpose gives the
intersection size of every document pair. Only the tiles of that product that can contain a match are computed:

1. Deduplicate documents that have the same word sequence.
2. Partition by column, count the entries in each column, and drop singleton columns.
3. Partition by row, drop documents with too few remaining entries, and compute the prefix (rarest columns) of the rest.
4. Regroup rows into bounded blocks that tend to co-locate near-duplicates. A document is routed to the tile pairing
   its block with another only if they share a prefix column and their sizes allow the overlap required for a match.
5. Multiply the rows in each tile to get the overlaps, and discard pairs below the threshold.

Hashes are only used to route documents to tiles, so collisions add work but never lose a match. Tiles compare the
actual words, and each document pair belongs to exactly one tile. When only connected components are needed, tiles that
cannot merge two components are skipped, so the cost of a large near-duplicate cluster is linear in its size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    xxhash64,
)

from tillhouse.llm import incidence
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import (
    broadcast_if_small,
    column,
    deduplicate_by_key,
    text_column,
)
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.session import materialize

# Documents per row block, which bounds the pairs per tile. Much smaller blocks are enough to find any single match.
BLOCK_ROWS = 1024
FIRST_PASS_BLOCK_ROWS = 32
# Children per block in a family's block tree. A shallow tree needs as many tiles as a deep one but has shorter paths.
FAN_OUT = 128
# A column is hot if it would fill this fraction of a column block. The sampling rate is chosen so that such a column
# is expected to appear SAMPLED_ENTRIES_PER_HOT_COLUMN times.
HOT_COLUMN_BLOCK_FRACTION = 1 / 8
SAMPLED_ENTRIES_PER_HOT_COLUMN = 50
MAX_HOT_COLUMNS = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Shingles are sequences of `width` consecutive words from the full text, with ASCII letters lowercased. A shorter
    text has a single shingle of all its words. Null or blank texts have no shingles and never match, even each other.

    `key` must name an integer column. Rows with a null key are ignored, and rows are deduplicated by key, keeping the
    text that sorts last. No other columns are read. Empty input produces empty output.

    `block_entries` and `tile_entries` control how many matrix entries a task holds at once. They do not affect results.
    """

    width: int = 5
    percent: int = 80
    key: str = "doc_id"
    text: str = "text"
    block_entries: int = 2**20
    tile_entries: int = 2**18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )

    def classes(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return `n_shingles` and `component_id` (the minimum key in the connected component) for each key.

        `count_links` adds the match count as `n_links`. This requires every tile, so the cost is quadratic in the size
        of a near-duplicate cluster, although tiles still emit one row per document rather than per pair.
        """
        fingerprints, representatives, prefixes, texts = self._prepared(documents)
        if count_links:
            edges = materialize(
                self._links(texts, self._routes(self._in_blocks(prefixes)))
            )
            roots = connected_components(edges.drop("links"))
            link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
            representatives = representatives.join(link_counts, "id", "left")
        else:
            roots = self._roots(texts, prefixes)
        with_roots = representatives.join(roots, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        return salted_join(
            fingerprints, with_roots.drop("id", "size"), "fingerprint"
        ).select(
            col("id").alias(self.key),
            col("size").alias("n_shingles"),
            coalesce("root", "id").alias("component_id"),
            *(
                [expr("zeroifnull(links) + zeroifnull(copies - 1) AS n_links")]
                if count_links
                else []
            ),
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct word sequences, and a mapping from documents to representatives.

        The first DataFrame has `left_id` < `right_id` and `similarity`. Each id is the minimum key with that word
        sequence. The second maps the key of each non-blank document to this id, as `representative_id`.
        """
        fingerprints, representatives, prefixes, texts = self._prepared(documents)
        width, percent = self.width, self.percent

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            left_rows, right_rows, similarity = incidence.find_similar_pairs(
                tile, width, percent
            )
            ids = np.sort(
                tile["id"].to_numpy()[np.stack([left_rows, right_rows])], axis=0
            )
            return pa.table(
                {"left_id": ids[0], "right_id": ids[1], "similarity": similarity}
            )

        tiles = _tiles(texts, self._routes(self._in_blocks(prefixes)))
        lookup = representatives.selectExpr("fingerprint", "id AS representative_id")
        return (
            tiles.applyInArrow(
                find_tile_pairs, "left_id long, right_id long, similarity double"
            ),
            salted_join(fingerprints, lookup, "fingerprint", "inner").select(
                col("id").alias(self.key), "representative_id"
            ),
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one unmodified row for each component's minimum key and all null-key rows."""
        deduped = deduplicate_by_key(documents, self.key, column(self.text))
        components = self.classes(documents)
        duplicates = materialize(
            components.where(column(self.key) != col("component_id")).select(
                column(self.key)
            )
        )
        return deduped.join(
            broadcast_if_small(duplicates), self.key, "left_anti"
        ).select(*map(column, deduped.columns))

    def _prepared(
        self, documents: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Materialize the document fingerprints, representatives, candidate prefixes and candidate texts."""
        texts = documents.select(
            column(self.key).cast("long").alias("id"), column(self.text).alias("text")
        )
        texts = deduplicate_by_key(texts.where("id IS NOT NULL"), "id", col("text"))
        texts = texts.withColumn("text", text_column("text"))
        fingerprints, representatives = self._rows(texts)
        prefixes = self._prefixes(texts, fingerprints, representatives)
        candidate_texts = texts.join(
            broadcast_if_small(prefixes.select("id")), "id", "left_semi"
        )
        return fingerprints, representatives, prefixes, materialize(candidate_texts)

    def _rows(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's size and fingerprint, and one representative per word sequence with its `copies`."""
        width = self.width
        schema = "id long, spread long, size long, fingerprint binary"
        fingerprints = materialize(
            _map_slices(
                texts,
                lambda batch: incidence.fingerprint_documents(batch, width),
                schema,
            )
        )
        by_fingerprint = fingerprints.where("size > 0").groupBy("fingerprint", "size")
        representative_aggs = F.min("id").alias("id"), min_by("spread", "id").alias(
            "spread"
        )
        return fingerprints, materialize(
            by_fingerprint.agg(*representative_aggs, count("*").alias("copies"))
        )

    def _prefixes(
        self, texts: DataFrame, fingerprints: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        num_documents, num_entries = fingerprints.agg(count("*"), F.sum("size")).first()
        num_blocks = min(
            math.ceil((num_entries or 1) / self.block_entries), incidence.MAX_BLOCKS
        )
        width = self.width
        percent = self.percent
        hot_columns = self._hot_columns(texts, num_documents)

        def partition_by_column(batch: pa.RecordBatch) -> pa.RecordBatch:
            return incidence.partition_entries_by_column(
                batch, width, num_blocks, hot_columns
            )

        def partition_by_row(column_block: pa.Table) -> pa.Table:
            return incidence.partition_shared_entries_by_row(column_block, num_blocks)

        def get_prefixes(row_block: pa.Table, block_documents: pa.Table) -> pa.Table:
            return incidence.compute_prefixes(row_block, block_documents, percent)

        row_metadata = representatives.selectExpr(
            "id", "size", "copies", f"spread % {num_blocks} AS block"
        )
        return materialize(
            _map_slices(
                texts,
                partition_by_column,
                incidence.PACKED_ENTRIES_SCHEMA,
                incidence.PACKING_BYTES,
            )
            .groupBy("block")
            .applyInArrow(partition_by_row, incidence.PACKED_ENTRIES_SCHEMA)
            .groupBy("block")
            .cogroup(row_metadata.groupBy("block"))
            .applyInArrow(
                get_prefixes,
                "id long, size long, copies long, shared long, family long, prefix array<long>",
            )
        )

    def _hot_columns(self, texts: DataFrame, documents: int) -> np.ndarray:
        """Return the hashes of shingles frequent enough to skew a column block, least frequent first.

        Frequencies are estimated from a sample. This only affects how entries are partitioned; none are dropped.
        """
        width = self.width
        min_count = self.block_entries * HOT_COLUMN_BLOCK_FRACTION
        if documents < min_count:
            return np.empty(0, np.int64)

        def hash_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles = incidence.Shingles.of(
                incidence.lowercase_words(batch["text"]), width
            )
            return pa.record_batch({"hash": shingles.hashes()})

        fraction = min(1.0, SAMPLED_ENTRIES_PER_HOT_COLUMN / min_count)
        counts = (
            _map_slices(
                texts.sample(fraction=fraction, seed=0), hash_shingles, "hash long"
            )
            .groupBy("hash")
            .count()
        )
        hot = (
            counts.where(col("count") >= min_count * fraction)
            .orderBy(desc("count"), "hash")
            .limit(MAX_HOT_COLUMNS)
        )
        return hot.toArrow()["hash"].to_numpy()[::-1].copy()

    def _in_blocks(
        self, prefixes: DataFrame, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Assign each row a `block` by family, salting families that have too many rows or entries."""
        salt_counts = self._beyond_one_block(prefixes, "family", block_rows)
        salted = salted_join(prefixes, salt_counts, "family").fillna({"salts": 1})
        return salted.withColumn("salt", pmod(xxhash64("id"), "salts")).withColumn(
            "block", _salted_block_id("salt")
        )

    def _beyond_one_block(
        self, prefixes: DataFrame, group_key: str, block_rows: int
    ) -> DataFrame:
        load = F.sum(
            greatest(col("size") / self.tile_entries, lit(1 / block_rows)).cast(
                "decimal(18,9)"
            )
        )
        return (
            prefixes.groupBy(group_key)
            .agg(ceil(load).cast("long").alias("salts"))
            .where("salts > 1")
        )

    def _routes(
        self, blocked: DataFrame, settled_sql: str = "false", pending_sql: str = "true"
    ) -> DataFrame:
        """Pair each candidate document with every `other` block that may contain a match.

        Uses positional filtering: the overlap of two rows is at most the number of entries from their rarest shared
        column onward, which gives an upper bound (`reach`) on the size of a matching document. No matches are sought
        within a `settled` family or between two rows that are both not `pending`. Families are joined before their
        blocks to keep this pruning cheap.
        """
        reach_sql = f"(shared - place) * {100 + self.percent} div {self.percent} - size AS reach"
        entries = blocked.select(
            "*", posexplode("prefix").alias("place", "column")
        ).selectExpr(
            "id",
            "copies",
            "family",
            "block",
            "size",
            "column",
            reach_sql,
            f"{settled_sql} AS settled",
            f"{pending_sql} AS pending",
        )
        blocks = entries.groupBy(
            "column", col("family").alias("other_family"), col("block").alias("other")
        ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
        families = entries.groupBy("column", col("family").alias("other_family")).agg(
            count("*").alias("holders"), bool_or("pending").alias("other_pending")
        )
        needs_comparison = "(other_family <> family OR holders > 1 AND NOT settled) AND (pending OR other_pending)"
        candidates = lookup_join(entries, families, "column", "inner").where(
            needs_comparison
        )
        return (
            lookup_join(candidates, blocks, ["column", "other_family"], "inner")
            .where("least_size <= reach AND size <= most_reach")
            .select("id", "copies", "block", "other")
            .distinct()
        )

    def _links(self, texts: DataFrame, routes: DataFrame) -> DataFrame:
        """Return each matched document's minimum reachable id (`root`) and match count (`links`) within each tile."""
        width, percent = self.width, self.percent

        def summarise_tile(tile: pa.Table) -> pa.Table:
            return incidence.summarise_links(tile, width, percent)

        return _tiles(texts, routes).applyInArrow(
            summarise_tile, "id long, root long, links long"
        )

    def _roots(self, texts: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Compute the connected components of the match graph as `id` and `root`, skipping redundant tiles.

        The first pass uses small blocks. It compares only the first block of each family across families, and the
        blocks within a family along a shallow tree. This merges a large near-duplicate cluster into one component,
        which becomes its own `settled` family. The second pass runs the remaining comparisons.
        """
        blocked = self._in_blocks(prefixes, FIRST_PASS_BLOCK_ROWS)
        parent = f"(salt - 1) div {FAN_OUT}"
        children = f"sequence({FAN_OUT} * salt + 1, {FAN_OUT} * (salt + 1))"
        neighbour = explode(
            expr(
                f"filter(array_append({children}, {parent}), near -> near <> salt AND near < salts)"
            )
        )
        tree_routes = (
            blocked.where("salts > 1")
            .withColumn("near", neighbour)
            .select("id", "copies", "block", _salted_block_id("near"))
        )
        routes = self._routes(blocked.where("salt = 0")).union(tree_routes)
        roots = connected_components(self._links(texts, routes).drop("links"))
        if blocked.where("salt > 0").isEmpty():
            return roots

        with_roots = blocked.join(roots, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        large_components = self._beyond_one_block(
            with_roots, "root", FIRST_PASS_BLOCK_ROWS
        ).selectExpr("root", "true AS is_large")
        family_sql = "struct(is_large IS NOT NULL AS settled, if(is_large, root, family) AS name) AS family"
        regrouped = salted_join(
            with_roots, large_components, "root", sampled=roots
        ).selectExpr(
            "id",
            "size",
            "copies",
            "shared",
            "prefix",
            family_sql,
            "salt > 0 AS pending",
        )
        routes = self._routes(
            self._in_blocks(materialize(regrouped)), "family.settled", "pending"
        )
        return connected_components(
            self._links(texts, routes).drop("links").union(roots)
        )


def _salted_block_id(salt_col: str) -> Column:
    return xxhash64("family", salt_col)


def _tiles(texts: DataFrame, routes: DataFrame) -> GroupedData:
    """Join texts to their routes and group them by the block pair that identifies each tile."""
    routed = texts.join(broadcast_if_small(materialize(routes)), "id")
    tile_exprs = (
        "least(block, other) AS `left`",
        "greatest(block, other) AS `right`",
        "block <= other AS is_left",
    )
    return routed.selectExpr("id", "copies", "text", *tile_exprs).groupBy(
        "left", "right"
    )


def _map_slices(
    texts: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = incidence.SLICE_BYTES,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(kernel, incidence.slice_text_batch(batch, max_bytes))

    return texts.mapInArrow(process_batches, schema)
