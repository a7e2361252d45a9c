"""Per-key metrics with a single definition for both batch and streaming aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.sql_text import quoted

# Maps each aggregate function to the function that merges its partial results.
_COMBINERS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


@dataclass(frozen=True)
class Metrics:
    """Metric definitions: `totals` maps names to SQL aggregates, `distinct` to SQL expressions for distinct counts.

    Nulls are not counted, so a conditional expression gives a conditional distinct count.
    """

    keys: tuple[str, ...]
    totals: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Compute exact metrics for a batch DataFrame.

        Distinct values are shuffled by key and value, so a hot key's values are counted in
        disjoint partitions across all tasks, and only the partial counts are merged.
        """
        distinct_counts = (
            F.expr(f"count(DISTINCT {expr}) AS {name}")
            for name, expr in self.distinct.items()
        )
        return df.groupBy(*self.keys).agg(*self.total_columns(), *distinct_counts)

    def total_columns(self) -> list[Column]:
        return [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in self.totals.items()
        ]

    def members(self, df: DataFrame) -> DataFrame:
        """Explode each row: `measure` 0 for the totals, and `measure` n with the nth `distinct` value as `member`."""
        exprs = ", ".join(["NULL", *self.distinct.values()])
        exploded = df.selectExpr(
            "*", f"posexplode(array({exprs})) AS (measure, member)"
        )
        return exploded.filter("measure = 0 OR member IS NOT NULL")


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    num_salts: int,
) -> DataFrame:
    """Aggregate in two phases: by key and salt, to spread a hot key over `num_salts` tasks, and then by key.

    `aggregates` maps names to a function (count, sum, min or max) and its SQL argument. The salt is a
    row hash rather than a random value, so a retried task sends each row to the same partition.
    """
    salt = F.pmod(F.hash(*map(quoted, df.columns)), F.lit(num_salts))
    partial_aggs = (
        F.expr(f"{function}({expr}) AS {name}")
        for name, (function, expr) in aggregates.items()
    )
    final_aggs = (
        F.expr(f"{_COMBINERS[function]}({name}) AS {name}")
        for name, (function, _) in aggregates.items()
    )
    return df.groupBy(*keys, salt).agg(*partial_aggs).groupBy(*keys).agg(*final_aggs)
