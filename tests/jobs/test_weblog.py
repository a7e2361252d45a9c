import datetime as dt
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from clickmill.functions.times import arrival_day
from clickmill.jobs.dashboards import repair
from clickmill.jobs.delivery.lake import archive_raw_feeds, define_archive_table
from clickmill.jobs.weblog import (
    cleaning,
    dated_clicks,
    layers,
    next_day,
    operations,
    records,
)
from clickmill.sinks.fan_out import QUARANTINE
from clickmill.sources.shop import create_table_source
from clickmill.streaming.run import await_queries
from tests.support.awkward import log_line
from tests.support.tables import at, collect_dicts, ms, get_physical_plan, values


def make_visit(user, **time_offset):
    line = log_line(
        f"userid={user}&site_id=7&eventType=view",
        msec=f"{ms(**time_offset) / 1000:.3f}",
    )
    return {"log_line": line, "arrived_at": at(**time_offset)}


@pytest.fixture
def sites(tables):
    return tables.add("site_zones", [{"mapping_id": 1, "site_id": 7, "zone_id": 3}])


def test_click_parsers_differ_in_defaults_and_parameter_names(spark, tables):
    line = log_line(
        "userid=42&eventType=view&lat=30.5&categorySec_id=8&merchandiseid=9",
        msec="1630059470.350",
    )
    log_df = tables.add("access_log", [{"log_line": line}]).read(spark)
    columns = (
        "ts",
        "tss",
        "user_id",
        "from_type",
        "latitude",
        "longitude",
        "category_id",
        "merchandise_id",
    )
    common_values = (1630059470350, "2021-08-27 10:17:50", 42, "", 30.5)
    assert values(records.click_records(log_df), *columns) == [
        (*common_values, 0.0, 8, 0)
    ]
    assert values(dated_clicks.dated_clicks(log_df), *columns) == [
        (*common_values, -1.0, -1, 9)
    ]


def test_streaming_view_matches_batch_output(spark, awkward_tables, work, run):
    log = awkward_tables.source("access_log")
    await_queries(
        cleaning.clean_access_log(
            spark, log, work.path("clicks"), run.part("clean"), view="typed"
        )
    )
    writer = spark.sql("SELECT * FROM typed").writeStream.option(
        "path", work.path("typed")
    )
    await_queries(run.part("view").launch(spark, writer))
    assert values(spark.read.parquet(work.path("typed"))) == values(
        records.click_records(log.read(spark))
    )


def test_dated_clicks_respect_start_time_and_include_processing_time(
    spark, tables, work, run
):
    log = tables.add("access_log", [make_visit(8), make_visit(9, hours=1)]).starting_at(
        at(hours=1)
    )
    started_at = dt.datetime.now(dt.UTC)
    await_queries(dated_clicks.load_dated_clicks(spark, log, work.path("clicks"), run))
    (click,) = collect_dicts(
        dated_clicks.DATED_CLICKS.at(work.path("clicks")).read(spark)
    )
    assert click["user_id"] == 9
    assert started_at <= click["processed_at"] <= dt.datetime.now(dt.UTC)


def test_every_log_line_is_decoded_or_quarantined(spark, awkward_tables, work):
    decoded_ids = set(
        values(
            cleaning.decode_access_log(
                spark, awkward_tables.source("access_log"), work.root
            ),
            "msg_id",
        )
    )
    log_rows = awkward_tables.rows("access_log")
    undecoded_rows = [
        (row["msg_id"], row["log_line"])
        for row in log_rows
        if row["msg_id"] not in decoded_ids
    ]
    assert (
        values(QUARANTINE.at(work.root).read(spark), "msg_id", "text") == undecoded_rows
    )


def test_rejected_lines_are_quarantined_with_reason(spark, awkward_tables, work):
    report_df = cleaning.report_rejects(
        spark, awkward_tables.source("access_log"), work.root
    )
    rejection_counts = dict(
        values(report_df.filter("outcome <> 'kept'").groupBy("outcome").sum("messages"))
    )
    assert len(rejection_counts) == 7
    assert (
        Counter(values(QUARANTINE.at(work.root).read(spark), "reason"))
        == rejection_counts
    )


def test_single_layer_reads_only_existing_upstream_output(
    spark, tables, sites, work, run
):
    def run_layer(name):
        await_queries(
            *layers.run_warehouse_layers(
                spark, tables.source("access_log"), sites, work.root, run, name
            )
        )

    tables.add("access_log", [make_visit(7), make_visit(8)])
    run_layer("cleaned")
    tables.add("access_log", [make_visit(9)])
    run_layer("widened")
    assert values(
        layers.ENRICHED_CLICKS.at(work.path("widened")).read(spark),
        "user_id",
        "zone_id",
    ) == [(8, 3)]
    assert layers.HOURLY_METRICS.at(work.path("hourly")).read(spark).isEmpty()


def test_new_lines_propagate_through_running_layers(
    spark, tables, sites, work, live_run
):
    queries = layers.run_warehouse_layers(
        spark, tables.add("access_log"), sites, work.root, live_run
    )
    tables.add("access_log", [make_visit(8), make_visit(8, minutes=59), make_visit(9)])
    for query in queries:
        query.processAllAvailable()
    assert values(layers.HOURLY_METRICS.at(work.path("hourly")).read(spark)) == [
        (at(), 3, "view", 3, 2)
    ]


def test_backfill_from_archive_overwrites_only_requested_days(
    spark, tables, sites, work, run
):
    def archive_and_report(*date_range):
        feeds = (
            tables.source("access_log"),
            tables.add("event_feed"),
            tables.add("binlog_feed"),
        )
        await_queries(*archive_raw_feeds(spark, *feeds, work.path("archive"), run))
        log = define_archive_table(work.path("archive"), "access_log").as_source(spark)
        next_day.build_daily_report(
            spark, log, sites, work.path("detail"), work.path("report"), *date_range
        )

    day1, day2 = at().date(), at(days=1).date()
    tables.add("access_log", [make_visit(8), make_visit(8, days=1)])
    archive_and_report()
    tables.add(
        "access_log",
        [
            make_visit(9),
            make_visit(9, days=1) | {"arrived_at": at(days=4)},
            make_visit(8, days=1),
        ],
    )
    archive_and_report(day2, day2)
    assert values(
        next_day.DAILY_SITE_REPORT.at(work.path("report")).read(spark), "day", "actions"
    ) == [(day1, 1), (day2, 2)]
    assert values(next_day.CLICK_DETAIL.at(work.path("detail")).read(spark), "day") == [
        day1,
        day2,
        day2,
    ]


def create_archived_source(spark, source, table_name, archive_dir):
    source.read(spark).select("*", arrival_day()).write.partitionBy("day").parquet(
        str(archive_dir)
    )
    return create_table_source(table_name, str(archive_dir))


def corrupt_day_files(source, day_offset):
    """Corrupt the Parquet files in a day partition so that any read of them fails."""
    for file in Path(source.location, f"day={at(days=day_offset).date()}").glob(
        "*.parquet"
    ):
        file.write_bytes(b"x" * file.stat().st_size)


def test_scan_and_replay_prune_day_partitions(spark, tables, tmp_path, work):
    raw_log = tables.add("access_log", [make_visit(8, days=day) for day in range(3)])
    log = create_archived_source(spark, raw_log, "access_log", tmp_path / "log")
    rows = [{"ts": ms(days=day), "arrived_at": at(days=day)} for day in range(2)]
    actions = create_archived_source(
        spark, tables.add("app_actions", rows), "app_actions", tmp_path / "actions"
    )
    for source, day in ((log, 0), (log, 2), (actions, 0)):
        corrupt_day_files(source, day)
    matched_df = operations.scan_raw_log(spark, log, at(days=1), at(days=2), "userid=8")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2025-03-04.*day#\d+ <= 2025-03-04",
        get_physical_plan(matched_df),
    )
    assert values(matched_df, "arrived_at") == [at(days=1)]
    repair.replay_day(spark, actions, work.root, at(days=1).date())
    assert values(repair.DAILY_SITE_METRICS.at(work.root).read(spark), "actions") == [1]


def test_daily_report_prunes_partitions_but_includes_week_late_data(
    spark, tables, sites, tmp_path, work
):
    raw_log = tables.add(
        "access_log",
        [
            make_visit(8),
            make_visit(8, days=1),
            make_visit(9) | {"arrived_at": at(days=7)},
        ],
    )
    log = create_archived_source(spark, raw_log, "access_log", tmp_path / "log")
    output_paths = (work.path("detail"), work.path("report"))
    next_day.build_daily_report(
        spark, log, sites, *output_paths, at(days=1).date(), at(days=1).date()
    )
    corrupt_day_files(log, 1)
    next_day.build_daily_report(
        spark, log, sites, *output_paths, at().date(), at().date()
    )
    assert values(
        next_day.DAILY_SITE_REPORT.at(work.path("report")).read(spark), "day", "actions"
    ) == [
        (at().date(), 2),
        (at(days=1).date(), 1),
    ]


@pytest.mark.parametrize("data", ["awkward_tables", "large_sample"])
def test_response_time_percentiles_are_within_rank_tolerance(spark, request, data):
    tables = request.getfixturevalue(data)
    latencies = defaultdict(list)
    for row in tables.rows("access_log"):
        fields = (row["log_line"] or "").split("|")
        if len(fields) == 15 and re.fullmatch(r"[0-9]+(\.[0-9]+)?", fields[2]):
            latencies[row["arrived_at"].date(), fields[12]].append(float(fields[2]))
    for row in collect_dicts(operations.request_time_percentiles(spark, tables.folder)):
        sorted_latencies = sorted(latencies.pop((row["day"], row["upstream_addr"])))
        count = len(sorted_latencies)
        assert (row["requests"], row["max_seconds"]) == (count, sorted_latencies[-1])
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [
                rank
                for rank, latency in enumerate(sorted_latencies, 1)
                if latency == row[column]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
    assert not latencies
