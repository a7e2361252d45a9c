"""Test the query plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from clickmill.jobs.ads import attribution, traffic
from clickmill.jobs.binlog import orders, prices
from clickmill.jobs.dashboards import audience, repair
from clickmill.jobs.exams import scores
from clickmill.jobs.users import behaviour
from clickmill.jobs.weblog import dated_clicks, operations, parameters, records
from clickmill.jobs.widening import clicks
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordered import OrderedScan, running_sum
from clickmill.plans.size import fits_broadcast
from clickmill.plans.skew import find_hot_keys
from clickmill.session import settings
from tests.support.tables import at, get_physical_plan, values

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield a DataFrame where one key has a third of the rows, with a fixed number of shuffle partitions."""
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"},
    ):
        yield spark.range(NUM_ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")


def max_partition_rows(df, column):
    return max(
        values(
            df.groupBy(F.spark_partition_id()).agg(F.count(column).alias("rows")),
            "rows",
        )
    )


def test_find_hot_keys_returns_only_skewed_key(skewed):
    assert find_hot_keys(skewed, "key") == (-1,)


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    dim_df = spark.range(-1, NUM_ROWS).selectExpr("id AS key", "id AS name")
    assert max_partition_rows(skewed.join(dim_df, "key"), "name") > NUM_ROWS / 3
    assert (
        max_partition_rows(lookup_join(skewed, dim_df, ["key"]), "name") < NUM_ROWS / 9
    )


def test_ordered_scan_distributes_hot_key_across_partitions(skewed):
    scan = OrderedScan.of(skewed, ["key"], ["id"]).add(total=running_sum(F.col("id")))
    assert max_partition_rows(scan.rows, "total") < NUM_ROWS / 9


def test_broadcast_decision_uses_measured_size_not_file_size(spark, work):
    dim_df = work.save(spark.range(300).selectExpr("id", "repeat('x', 50000) AS text"))
    assert not fits_broadcast(dim_df)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10), dim_df, ["id"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(spark.range(10), dim_df.filter("id < 10"), ["id"])
    )


def test_fits_broadcast_rejects_large_dimension_without_full_scan(spark, work):
    num_files = 17 * spark.sparkContext.defaultParallelism
    dim_df = work.save(spark.range(0, 100 * num_files, 1, num_files))
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row(_):
        rows_scanned.add(1)
        return True

    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with settings(spark, limits):
        assert not fits_broadcast(dim_df.filter(F.udf(count_row, "boolean")("id")))
        assert fits_broadcast(dim_df.filter("id < 64"))
        assert not fits_broadcast(dim_df.filter("id < 65"))
    assert rows_scanned.value <= 100


def test_predicate_pushdown_and_column_pruning_apply_to_both_join_sides(spark, sample):
    plan = get_physical_plan(scores.weighted_score_job(spark, sample.folder))
    assert "LessThan(age,20)" in plan
    assert "GreaterThan(score1,60.0)" in plan
    assert "class_name" not in plan


def test_time_bounds_are_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(
        operations.scan_raw_log(
            spark, sample.source("access_log"), at(), at(hours=1), "a=b"
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(arrived_at.*LessThan\(arrived_at", plan
    )


@pytest.mark.parametrize("parse", [records.click_records, dated_clicks.dated_clicks])
def test_log_line_and_query_string_are_each_split_once(spark, sample, parse):
    plan = get_physical_plan(parse(sample.source("access_log").read(spark)))
    assert plan.count("split(") == 2
    assert "Exchange" not in plan


def test_json_is_parsed_once_regardless_of_filters(spark, sample):
    decoded_df = clicks.decode_clicks(sample.source("action_feed").read(spark))
    plan = get_physical_plan(
        decoded_df.filter(
            "parsed AND user_id > 3 + 4 AND event_type = 'view' AND msg_id > 5"
        )
    )
    assert plan.count("parseJson") == 1
    assert "GreaterThan(msg_id,5)" in plan


@pytest.mark.parametrize(
    "report",
    [
        attribution.conversion_attribution_backfill,
        attribution.last_click_attribution,
        attribution.offer_conversion_report,
        traffic.skewed_advertiser_totals,
        traffic.late_rows_audit,
        orders.payment_order_reconciliation,
        prices.merchandise_price_history,
        audience.daily_site_visitors,
        repair.hot_key_detection,
        behaviour.user_sessions,
        behaviour.purchase_funnel,
        behaviour.daily_retention,
        operations.request_time_percentiles,
        operations.shard_hotspot_report,
        parameters.query_params_to_columns,
        parameters.query_param_profile,
        parameters.search_terms_daily,
    ],
)
def test_reports_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, sample, report
):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|EvalPython",
        get_physical_plan(report(spark, sample.folder)),
    )
