"""Run two streams under one checkpoint, so a batch of facts is always paired with the same changes or state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.plans.reuse import cached
from clickmill.sinks.declared import BatchWriter
from clickmill.streaming.run import Run


def foreach_paired_batch(
    run: Run,
    facts_df: DataFrame,
    changes_df: DataFrame,
    write: Callable[[DataFrame, DataFrame, int], None] | BatchWriter,
    output_mode: str = "append",
    *,
    marked_by: str | None = None,
) -> StreamingQuery:
    """Start passing each batch's facts, changes and batch ID to `write`.

    With `marked_by`, `write` receives both in one DataFrame, where that column is true for facts and columns with the
    same name are shared. Scanning it reads the batch once, whereas a union of the two parts would read it twice.
    """
    is_fact_col = marked_by or "_is_fact"
    renames = (
        {} if marked_by else {name: f"_change_{name}" for name in changes_df.columns}
    )
    combined_df = facts_df.selectExpr("*", f"true AS {is_fact_col}").unionByName(
        changes_df.withColumnsRenamed(renames).selectExpr(
            "*", f"false AS {is_fact_col}"
        ),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if marked_by:
                write(batch_df, batch_id)
            else:
                new_changes_df = (
                    batch_df.filter(f"NOT {is_fact_col}")
                    .select(*renames.values())
                    .toDF(*renames)
                )
                write(
                    batch_df.filter(is_fact_col).select(*facts_df.columns),
                    new_changes_df,
                    batch_id,
                )

    return run.each_batch(combined_df, write_batch, output_mode)
