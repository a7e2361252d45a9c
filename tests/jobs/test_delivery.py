import json
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickmill.jobs.delivery import database, declarations, exports, numbering, shards
from clickmill.session import settings
from clickmill.sinks import fan_out
from clickmill.streaming.run import await_queries
from tests.support.tables import at, message, values


@pytest.mark.parametrize("data", ["awkward_tables", "large_sample"])
def test_each_site_maps_to_one_shard_and_stays_ordered_across_files(
    spark, request, data
):
    tables = request.getfixturevalue(data)
    actions = sorted(
        tables.rows("app_actions"), key=lambda row: (row["arrived_at"], row["msg_id"])
    )
    site_counts = Counter()
    expected = []
    shards_by_site = defaultdict(set)
    for row in actions:
        site_counts[row["site_id"]] += 1
        expected.append((row["msg_id"], row["site_id"], site_counts[row["site_id"]]))
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": str(len(actions) // 40),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_files_conf):
        output_rows = values(shards.site_keyed_layout(spark, tables.folder))
    for _, site, shard, _ in output_rows:
        shards_by_site[site].add(shard)
    assert [
        (msg_id, site, position) for msg_id, site, _, position in output_rows
    ] == sorted(expected)
    assert all(len(site_shards) == 1 for site_shards in shards_by_site.values())
    assert len(site_counts) < 200 or set().union(*shards_by_site.values()) == set(
        range(12)
    )


def test_sharding_supports_custom_key_and_preserves_all_columns(
    spark, awkward_tables, work
):
    actions = awkward_tables.source("app_actions")
    shards.shard_by_key(spark, actions, work.root, key="user_id", shards=3)
    sharded_df = shards.KEYED_ACTIONS.at(work.root).read(spark)
    assert values(sharded_df.drop("shard")) == values(actions.read(spark))
    assert set(values(sharded_df, "shard")) == {0, 1, 2}
    assert len(set(values(sharded_df, "user_id", "shard"))) == len(
        set(values(sharded_df, "user_id"))
    )


def test_rebalance_evenly_distributes_messages_with_same_shard_and_key(spark, tables):
    lines = {12 * n: (None, "", "家")[n % 3] for n in range(8000)}
    tables.add(
        "access_log",
        (
            {"msg_id": n, "shard": 3, "msg_key": "k", "log_line": line}
            for n, line in lines.items()
        ),
    )
    output_rows = values(shards.rebalance_skewed_shards(spark, tables.folder))
    assert [row[:4] for row in output_rows] == [
        (n, 3, "k", {None: None, "": 0, "家": 3}[line]) for n, line in lines.items()
    ]
    assert Counter(row[4] for row in output_rows) == pytest.approx(
        dict.fromkeys(range(4), 2000), rel=0.1
    )


def test_exports_respect_rows_per_file_limit(spark, tables, work, run):
    actions = tables.add("app_actions", [{}] * 25)
    events = tables.add("event_feed", [message('{\n"a":1\n}')] * 25)
    await_queries(
        exports.export_csv(
            spark, actions, work.path("csv"), run.part("csv"), rows_per_file=10
        ),
        exports.export_json(
            spark,
            events,
            work.path("json"),
            work.path("bad"),
            run.part("json"),
            rows_per_file=10,
        ),
    )
    for output in ("csv", "json"):
        assert values(
            spark.read.text(work.path(output)).groupBy(F.input_file_name()).count(),
            "count",
        ) == [5, 10, 10]


def test_inserted_messages_are_timestamped_and_printed_untruncated(
    spark, tables, work, run, capfd, monkeypatch
):
    # Executor stdout cannot be captured, so run the print function on the driver.
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, _: list(func(df.toArrow().to_batches())),
    )
    monkeypatch.setattr(fan_out, "pass_over", list)
    texts = sorted(["x" * 100_000, *(f"{number} {'家' * 200}" for number in range(99))])
    url = database.get_embedded_database_url(spark)
    start_time = time.time()
    await_queries(
        database.insert_messages(
            spark, tables.add("action_feed", map(message, texts)), url, work.name, run
        )
    )
    rows = values(database.define_message_table(url, work.name).read(spark))
    assert [row[:2] for row in rows] == [(text, 1) for text in texts]
    assert all(
        start_time <= insert_time / 1000 <= time.time() for _, _, insert_time in rows
    )
    printed_records = (
        json.loads(line.removeprefix("0> "))
        for line in capfd.readouterr().out.splitlines()
    )
    assert sorted(tuple(record.values()) for record in printed_records) == rows


def test_streams_are_sharded_by_key_or_rebalanced_across_restarts(
    spark, tables, work, run
):
    for hours in ((2, 1), (4, 3)):
        rows = [
            {"msg_id": hour, "site_id": 7, "arrived_at": at(hours=hour)}
            for hour in hours
        ]
        actions = tables.add("app_actions", rows)
        log = tables.add("access_log", [{"shard": 3}] * 400)
        await_queries(
            shards.keep_sharding_by_key(
                spark, actions, work.path("keyed"), run.part("keyed")
            ),
            shards.keep_rebalancing_log(
                spark, log, work.path("even"), run.part("even")
            ),
        )
    positions = values(
        shards.list_key_positions(spark, work.path("keyed")), "msg_id", "position"
    )
    assert positions == [(n, n) for n in range(1, 5)]
    rows_per_writer = Counter(
        values(shards.REBALANCED_LOG.at(work.path("even")).read(spark), "writer")
    )
    assert rows_per_writer == pytest.approx(dict.fromkeys(range(4), 200), rel=0.25)


def test_consumers_of_same_source_track_offsets_independently(spark, tables, work, run):
    def consume(consumer, source):
        await_queries(
            declarations.count_event_types(spark, source, consumer, work.root, run)
        )
        return values(
            declarations.EVENT_TYPE_COUNTS.at(work.path(consumer)).read(spark),
            "messages",
        )

    feed = tables.add("action_feed", [message({}), message({}, days=1)])
    assert consume("history", feed) == [2]
    tables.add("action_feed", [message({}, days=1)])
    assert consume("today", feed.starting_at(at(days=1))) == [2]
    assert consume("history", feed) == [3]


def test_sequence_resumes_after_interrupt_without_duplicates_or_gaps(
    spark, work, run, monkeypatch
):
    def generate_sequence():
        numbering.issue_numbers(
            spark, 20, work.path("numbers"), run, readers=3, per_batch=3
        )

    def raise_interrupt(query):
        raise KeyboardInterrupt

    sequence_table = numbering.SEQUENCE_NUMBERS.at(work.path("numbers"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(numbering, "numbers_emitted", raise_interrupt)
        generate_sequence()
    assert values(sequence_table.read(spark), "seq_value") == list(range(3, 12))
    for _ in range(2):
        generate_sequence()
        assert values(sequence_table.read(spark)) == [
            (number, number % 3) for number in range(3, 23)
        ]
    partition_id = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1).cast("int")
    assert sequence_table.read(spark).filter(partition_id != F.col("reader")).isEmpty()
