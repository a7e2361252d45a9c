"""Partition a corpus into equal-sized shards of similar documents, using a k-d tree over their metadata.

The tree is built one level at a time. Each oversized node is split along its widest dimension at the exact
byte-weighted median, found with a distributed running sum. Only sizes and coordinates are shuffled until the shards
are written. Ties are broken by id, so even a very large source or group of duplicates is split like any other data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickmill.llm.corpus import DOC_KEY_COLUMNS, build_doc_keys, text_bytes, pack_rows
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordered import OrderedScan, running_sum
from clickmill.plans.skew import MIN_ROWS_SETTING
from clickmill.session import settings
from clickmill.workspace import Workspace, scratch


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, key columns, `size`, zero-based `shard` and consecutive `slot` within that shard.

    Specify either `target_bytes` or the number of `shards`. A row's size is the UTF-8 byte length of its text (0 for
    null) plus one. Shards deviate from the target by about one document at most, and may be empty in a small corpus.
    Numeric `dimensions` keep their order, nulls first, and are scaled by their range in the corpus; other types are
    hashed. Duplicate rows each get their own slot.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and either positive target_bytes or a positive number of shards"
        )
    size = (F.octet_length(text_bytes()).cast("long") + 1).alias("size")
    point = F.array(*(_coordinate(docs, dimension) for dimension in dimensions)).alias(
        "point"
    )
    spark = docs.sparkSession
    with scratch(spark, "kd_tree") as workspace, settings(
        spark, {MIN_ROWS_SETTING: "0"}
    ):
        # A node is identified by its first shard; `leaves` is the number of shards it covers.
        points = workspace.save(
            docs.select(
                "doc_id", *build_doc_keys(), size, point, F.lit(0).alias("shard")
            )
        )
        total_bytes, ranges = points.agg(
            F.sum("size"), _normalized_extents([1.0] * len(dimensions))
        ).first()
        shard_count = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
        points = points.withColumn("leaves", F.lit(shard_count))
        for level in range((shard_count - 1).bit_length()):
            points = _split_nodes(points, ranges, 2**level, workspace)
        ranked = (
            OrderedScan.of(points, ["shard"], DOC_KEY_COLUMNS)
            .add(rank=running_sum(F.lit(1)))
            .rows
        )
        assignments = ranked.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "size",
            "shard",
            (F.col("rank") - 1).alias("slot"),
        )
        return Workspace(spark, "shards").save(assignments)


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, partition_col: str = "shard"
) -> None:
    """Write `docs` to the new directory `path` as one Parquet file per shard in `assignments`, sorted by slot."""
    while partition_col.lower() in map(str.lower, docs.columns):
        partition_col += "_"
    rows = pack_rows(docs).join(
        assignments.groupBy(*DOC_KEY_COLUMNS).agg(
            F.min(F.struct("shard", "slot")).alias("at")
        ),
        DOC_KEY_COLUMNS,
    )
    sorted_rows = (
        rows.select("at.*", "row")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_rows.select(F.col("shard").alias(partition_col), "row.*").write.partitionBy(
        partition_col
    ).parquet(path)


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _normalized_extents(ranges: Sequence[float]) -> Column:
    """Aggregate the extent (max - min) of the points along each dimension, as a fraction of its full range."""
    extents = (
        F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])
        for axis in range(len(ranges))
    )
    fractions = (
        extent / (full_range or 1)
        for extent, full_range in zip(extents, ranges, strict=True)
    )
    return F.array(*(F.coalesce(fraction, F.lit(0.0)) for fraction in fractions))


def _split_nodes(
    points: DataFrame, ranges: Sequence[float], node_count: int, workspace: Workspace
) -> DataFrame:
    """Assign each point to one of its node's two children, dividing the bytes in proportion to their leaf counts."""
    nodes = points.groupBy("shard").agg(
        F.sum("size").alias("node_bytes"), _normalized_extents(ranges).alias("widths")
    )
    nodes = nodes.selectExpr(
        "shard",
        "node_bytes",
        "int(array_position(widths, array_max(widths))) - 1 AS axis",
    )
    node_points = lookup_join(points, nodes, ["shard"], dimension_rows=node_count)
    node_points = workspace.save(
        node_points.withColumn("position", F.expr("point[axis]"))
    )
    scanned = (
        OrderedScan.of(node_points, ["shard"], ["position", *DOC_KEY_COLUMNS])
        .add(filled=running_sum(F.col("size")))
        .rows
    )
    left_leaves = F.expr("int(leaves div 2)")
    is_left = F.col("filled") - F.col("size") / 2 < F.col("node_bytes") * (
        left_leaves / F.col("leaves")
    )
    child_columns = {
        "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(F.col("leaves") - left_leaves),
    }
    return workspace.save(scanned.withColumns(child_columns).select(*points.columns))
