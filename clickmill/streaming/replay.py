"""Replay historical data to a streaming job in batches, in arrival order."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickmill.sinks.append import AppendTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.storage import Location
from clickmill.workspace import Workspace

# Session config for the maximum on-disk size of a backlog batch, in bytes. Defaults to 128 MB per core.
BATCH_BYTES_SETTING = "spark.clickmill.backlog.bytesPerBatch"

_BYTES_PER_CORE = 128 << 20


def create_backlog_source(
    workspace: Workspace, data_dir: str, name: str, order_by: str | None = None
) -> Source:
    """Create a source that streams a stored table in batches of bounded size.

    The table's files are unordered. For jobs that use a watermark, pass `order_by`: a table larger than one batch
    is then first copied to files range-partitioned by that column, so no rows are late and state is evicted as
    the job progresses.
    """
    spark = workspace.spark
    history = create_parquet_source(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    max_batch_bytes = int(
        spark.conf.get(BATCH_BYTES_SETTING, str(cores * _BYTES_PER_CORE))
    )
    num_batches = math.ceil(
        Location(spark, history.location).total_size() / max_batch_bytes
    )
    if num_batches <= 1:
        return history
    if order_by is None:
        return history.with_options(maxBytesPerTrigger=max_batch_bytes)
    topic_dir = Location(spark, workspace.path(f"{name}-in-order"))
    history.unparsed().read(spark).repartitionByRange(
        num_batches * cores, order_by
    ).write.parquet(topic_dir.path)
    # The streaming file source reads files in order of modification time.
    files, now = topic_dir.names("part-"), time.time()
    for age_ms, file in enumerate(
        sorted(files, key=lambda file: -int(file.split("-")[1]))
    ):
        (topic_dir / file).set_modified(now - age_ms / 1000)
    return Source(topic_dir.path, history.schema).with_options(maxFilesPerTrigger=cores)


def replay_in_parts(
    spark: SparkSession, history: Source, topic_dir: str, parts: int
) -> Iterator[Source]:
    """Write `history` to `topic_dir` in equal arrival-time intervals, yielding the topic as a source after each.

    A stored table's files are unordered, but watermarks and state expiry require ordered input.
    """
    df = history.unparsed().read(spark)
    arrival_us = F.unix_micros("arrived_at")
    min_us, max_us = (
        micros or 0 for micros in df.agg(F.min(arrival_us), F.max(arrival_us)).first()
    )
    interval_us = (max_us - min_us) // parts + 1
    table = AppendTable(history.schema).at(topic_dir)
    for part in range(parts):
        start, end = (
            F.timestamp_micros(F.lit(min_us + n * interval_us))
            for n in (part, part + 1)
        )
        table.write(
            df.filter((F.col("arrived_at") >= start) & (F.col("arrived_at") < end)),
            part,
        )
        yield table.as_source(spark)
