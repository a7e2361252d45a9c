import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickmill.functions.times import HOUR, SECOND
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import fan_out
from clickmill.sinks.keyed import KeyedTable
from clickmill.storage import Location
from clickmill.streaming.buffer import CountBuffer
from clickmill.streaming.cumulative import DailyCumulativeMetrics
from clickmill.streaming.hopping import HoppingCounts
from clickmill.streaming.live import start_metrics_upsert
from clickmill.streaming.lookup_cache import LookupCache
from clickmill.streaming.replay import replay_in_parts
from clickmill.streaming.run import await_queries
from clickmill.streaming.stretches import aggregate_time_segments
from clickmill.streaming.upkeep import LEASE_DURATION, Lease
from tests.support.tables import at, values

IDS_TABLE = AppendTable("msg_id BIGINT")
AUDIENCE_METRICS = Metrics(
    ("site_id",), {"actions": "count(*)"}, {"visitors": "user_id"}
)


def test_rejects_concurrent_run_with_same_name_or_checkpoint(
    spark, tables, work, live_run
):
    stream_df = tables.add("app_actions").stream(spark)
    sink = IDS_TABLE.at(work.path("ids"))
    first_query = live_run.append(stream_df, sink)
    for conflicting_run in (
        replace(live_run, checkpoint=work.path("other")),
        replace(live_run, name="other"),
    ):
        with pytest.raises(Exception, match="already active"):
            conflicting_run.append(stream_df, sink)
    assert first_query.isActive


def test_lease_held_by_another_process_blocks_run_until_expiry(
    spark, tables, work, run
):
    stream_df = tables.add("app_actions", [{}]).stream(spark)
    lease_dir = Location(spark, f"{run.checkpoint}/leases")
    other_lease = Lease(lease_dir)
    with pytest.raises(RuntimeError, match="already active"):
        run.append(stream_df, IDS_TABLE.at(work.path("ids")))
    (lease_dir / "lease-1").set_modified(
        time.time() - LEASE_DURATION.total_seconds() - 1
    )
    await_queries(run.append(stream_df, IDS_TABLE.at(work.path("ids"))))
    assert not other_lease.renew()
    assert Lease(lease_dir).renew()


def test_hot_key_is_preaggregated_to_one_row_per_time_segment(spark):
    messages_df = spark.range(0, 7200, 1, 1).selectExpr(
        "id AS msg_id", "timestamp_seconds(7199 - id) AS arrived_at"
    )
    segments_df = aggregate_time_segments(
        messages_df, F.lit(7), HOUR, small=F.when(F.col("msg_id") < 10, F.col("msg_id"))
    )
    assert values(segments_df, "first", "last", "key", "rows", "small") == [
        (0, 3_599_000_000, 7, 3600, None),
        (3_600_000_000, 7_199_000_000, 7, 3600, 9),
    ]


def test_starting_run_preserves_session_config(spark, tables, work, run):
    original_conf = spark.conf.getAll
    await_queries(
        run.each_batch(
            tables.add("app_actions", [{}]).stream(spark),
            IDS_TABLE.at(work.path("ids")).write,
        )
    )
    assert spark.conf.getAll == original_conf


def test_fan_out_restart_retries_failed_sink_without_duplicates(
    spark, tables, work, run
):
    def fail_write(batch_df, batch_id):
        raise OSError("made-up outage")

    stream_df = tables.add("app_actions", [{}, {}]).stream(spark)
    first_sink = IDS_TABLE.at(work.path("one"))
    second_sink = IDS_TABLE.at(work.path("other"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_queries(run.each_batch(stream_df, fan_out(first_sink.write, fail_write)))
    query = run.each_batch(stream_df, fan_out(first_sink.write, second_sink.write))
    await_queries(query)
    assert values(first_sink.read(spark)) == values(second_sink.read(spark)) == [1, 2]
    assert query.lastProgress.numInputRows == 2


def test_metrics_upsert_writes_only_updated_keys_and_reads_input_once(
    spark, tables, work, run
):
    table = KeyedTable(
        "site_id BIGINT, actions BIGINT, visitors BIGINT", AUDIENCE_METRICS.keys
    ).at(work.path("figures"))
    for visits in ([(1, 7), (1, 7), (2, 7), (None, None)], [(1, 7), (1, 8), (None, 7)]):
        source = tables.add(
            "app_actions", [{"site_id": site, "user_id": user} for site, user in visits]
        )
        query = start_metrics_upsert(AUDIENCE_METRICS, source.stream(spark), table, run)
        await_queries(query)
        assert query.lastProgress.numInputRows == len(visits)
    await_queries(
        start_metrics_upsert(AUDIENCE_METRICS, source.stream(spark), table, run)
    )
    assert table.last_batch(spark) == 1
    assert values(table.written_in(spark, 1)) == [(None, 2, 1), (1, 4, 2)]
    assert values(table.read(spark)) == values(AUDIENCE_METRICS.of(source.read(spark)))


@pytest.mark.parametrize("changes_only", [False, True])
def test_daily_cumulative_metrics_handle_out_of_order_data(spark, work, changes_only):
    metrics = DailyCumulativeMetrics(
        replace(AUDIENCE_METRICS, totals={}),
        "site_id BIGINT",
        6 * HOUR,
        work.root,
        changes_only,
    )
    for batch_id, visits in enumerate([[(7, 13), (8, 19)], [(7, 1)]]):
        rows = [(1, user, at(hours=hour)) for user, hour in visits]
        metrics.write(
            spark.createDataFrame(
                rows, "site_id BIGINT, user_id BIGINT, arrived_at TIMESTAMP"
            ),
            batch_id,
        )
    expected = {6: 1, 24: 2} if changes_only else {6: 1, 12: 1, 18: 1, 24: 2}
    actual = values(metrics.windows.read(spark), "window_end", "visitors")
    assert actual == [(at(hours=hour), visitors) for hour, visitors in expected.items()]


@pytest.mark.parametrize("overlap", [1, 3])
def test_hopping_counts_match_sliding_window_aggregation(
    spark, tables, work, run, overlap
):
    rng = random.Random(overlap)
    hopping = HoppingCounts((), "user_id", overlap * HOUR, HOUR)
    table = KeyedTable(
        "window_end TIMESTAMP, rows BIGINT, new_values BIGINT", ("window_end",)
    ).at(work.path("windows"))

    def write_batch(states_df, batch_id):
        table.add(hopping.windows(states_df), batch_id, ["new_values"])

    for _ in range(2):
        visits = (
            (rng.choice([None, *range(9)]), 30 * rng.randrange(20)) for _ in range(40)
        )
        source = tables.add(
            "app_actions",
            [{"user_id": user, "arrived_at": at(minutes=m)} for user, m in visits],
        )
        await_queries(
            run.each_batch(
                hopping.states(source.stream(spark), 10 * HOUR), write_batch, "update"
            )
        )
    windows = source.read(spark).groupBy(
        F.window("arrived_at", f"{overlap} hours", "1 hour").end.alias("end")
    )
    assert values(table.read(spark)) == values(
        windows.agg(F.count("*"), F.count_distinct("user_id"))
    )


@pytest.fixture
def counts(work):
    return KeyedTable("site_id BIGINT, actions BIGINT", AUDIENCE_METRICS.keys).at(
        work.path("counts")
    )


def test_count_buffer_persists_across_restarts_and_flushes_at_max_rows(
    spark, counts, run
):
    for batch_id, expected in enumerate([[], [], [(1, 12)], [(1, 12)]]):
        buffer = CountBuffer(spark, AUDIENCE_METRICS, counts, run, max_rows=10)
        buffer.hold(spark.range(4).selectExpr("1 AS site_id"), batch_id)
        assert values(counts.read(spark)) == expected
    buffer.pass_on()
    assert values(counts.read(spark)) == [(1, 16)]


def test_count_buffer_deletes_flushed_batches(spark, counts, run):
    buffer = CountBuffer(
        spark,
        AUDIENCE_METRICS,
        counts,
        replace(run, reader_grace=0 * SECOND),
        max_rows=8,
    )
    for batch_id in range(3):
        buffer.hold(spark.range(4).selectExpr("1 AS site_id"), batch_id)
    assert Location(spark, f"{run.checkpoint}/held").names("batch") == ["batch=2"]


def test_count_buffer_recovers_from_crash_between_compaction_and_flush(
    spark, counts, run, monkeypatch
):
    def crash_on_batch_17(folder, target, publish=Location.publish_as):
        if target.path.endswith("0017"):
            raise OSError("made-up crash")
        publish(folder, target)

    batch_df = spark.range(0, 1, 1, 1).selectExpr("1 AS site_id")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Location, "publish_as", crash_on_batch_17)
        for batch_id in range(18):
            CountBuffer(spark, AUDIENCE_METRICS, counts, run, max_rows=6).hold(
                batch_df, batch_id
            )
    assert counts.superseded_folders(spark)
    CountBuffer(spark, AUDIENCE_METRICS, counts, run, max_rows=6).hold(batch_df, 17)
    assert values(counts.read(spark)) == [(1, 18)]


def test_count_buffer_flushes_on_interval_while_stream_runs(
    spark, tables, counts, live_run
):
    buffer = CountBuffer(spark, AUDIENCE_METRICS, counts, live_run, max_rows=10)
    with ThreadPoolExecutor() as pool:
        pool.submit(
            buffer.consume,
            tables.add("app_actions", [{"site_id": 1}]).stream(spark),
            SECOND / 4,
        )
        deadline = time.monotonic() + 60
        while counts.last_batch(spark) is None and time.monotonic() < deadline:
            time.sleep(0.1)
        flushed_counts = values(counts.read(spark))
        for query in spark.streams.active:
            query.stop()
    assert flushed_counts == [(1, 1)]


@pytest.mark.parametrize(
    ("expiry", "second_fetch"), [(HOUR, [3]), (0 * HOUR, [1, 2, 3])]
)
def test_lookup_cache_reuses_entries_until_expiry(spark, work, expiry, second_fetch):
    fetch_calls = []

    def fetch(keys_df):
        fetch_calls.append(values(keys_df))
        return keys_df.filter("id <> 2").selectExpr("id", "id * 10 AS price")

    cache = LookupCache("id BIGINT", "price BIGINT", fetch, expiry, work.root)
    cache.widen(spark.range(3), 0)
    assert values(cache.widen(spark.range(1, 4), 1)) == [
        (1, 10, True),
        (2, None, False),
        (3, 30, True),
    ]
    assert fetch_calls == [[0, 1, 2], second_fetch]


def test_history_is_replayed_in_arrival_order(spark, tables, work):
    history = tables.add(
        "app_actions",
        [{"ts": hour, "arrived_at": at(hours=hour)} for hour in (9, 0, 5, 2)],
    )
    snapshots = [
        values(topic.read(spark), "ts")
        for topic in replay_in_parts(spark, history, work.root, 3)
    ]
    assert snapshots == [[0, 2], [0, 2, 5], [0, 2, 5, 9]]
