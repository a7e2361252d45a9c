"""Read a corpus and build document keys that do not depend on `doc_id` being unique."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.session import settings

DOC_KEY_COLUMNS = ["doc_key", "text_key"]

_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition stored documents only if they have too few partitions to use all cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def build_doc_keys() -> list[Column]:
    """Return expressions for `DOC_KEY_COLUMNS`, which are never null and sort documents by `doc_id`, nulls last.

    Rows with the same id and text count as one document. Rows with the same id but different texts are distinct.
    """
    doc_id = F.col("doc_id").cast("long")
    keys = F.coalesce(doc_id, F.lit(_MAX_DOC_ID)), F.xxhash64(
        doc_id, F.isnull("text"), "text"
    )
    return [key.alias(name) for key, name in zip(keys, DOC_KEY_COLUMNS, strict=True)]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the document keys and a `row` struct of all input columns, avoiding collisions with temporary columns."""
    return docs.select(*build_doc_keys(), F.struct("*").alias("row"))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a `with` block, delete each job's shuffle files when it finishes. Use for jobs whose results are saved."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
