import pytest

from clickmill.functions.times import HOUR
from clickmill.jobs.binlog import changes, expected, orders, upserts
from clickmill.sinks.fan_out import QUARANTINE
from clickmill.streaming import redelivery
from clickmill.streaming.run import await_queries
from tests.support.duck import assert_matches_sql, connect
from tests.support.tables import (
    make_cdc_message,
    get_executed_plan_nodes,
    message,
    ms,
    count_state_rows,
    values,
)


def test_extract_partitions_by_source_table_and_preserves_all_columns(
    spark, tables, work, run
):
    duplicates = [
        make_cdc_message("a", "INSERT", 1, {"id": 1, "n": None}, minutes=minute)
        for minute in (0, 59, 60)
    ]
    # The last message is intentionally truncated.
    feed = tables.add(
        "binlog_feed",
        [
            *duplicates,
            make_cdc_message("b", "DELETE", 2, {"id": 2}),
            message('{"table"'),
        ],
    )
    await_queries(
        changes.extract_binlog(
            spark, feed, work.path("out"), work.path("bad"), run, retention=HOUR
        )
    )
    table_a_df, table_b_df = (
        spark.read.parquet(work.path(f"out/source_table={name}")) for name in "ab"
    )
    assert values(table_a_df, "msg_id", "row_values") == [
        (msg_id, [("id", "1"), ("n", None)]) for msg_id in (1, 3)
    ]
    assert values(table_b_df, "binlog_type") == ["DELETE"]
    assert values(QUARANTINE.at(work.path("bad")).read(spark), "text") == ['{"table"']


def test_order_mirror_preserves_undeclared_columns(spark, tables, work, run):
    for es, row in enumerate([{"id": 1}, {"id": 1, "wrapping": "red"}]):
        feed = tables.add(
            "binlog_feed", [make_cdc_message("shop_order", "UPDATE", es, row)]
        )
        await_queries(orders.mirror_orders(spark, feed, work.path("orders"), run))
    assert values(
        orders.ORDER_MIRROR.at(work.path("orders"))
        .read(spark)
        .select("row_values.wrapping")
    ) == ["red"]


def test_refund_retracts_sale_from_original_zone_after_site_is_remapped(
    spark, tables, work, run
):
    def update_dashboard(step, status):
        sites = tables.add(
            "site_zones", [{"mapping_id": -step, "site_id": 7, "zone_id": step}]
        )
        order = {
            "id": 1,
            "user_id": 9,
            "site_id": 7,
            "amount": 50,
            "created_ms": ms(),
            "status": status,
        }
        feed = tables.add(
            "binlog_feed", [make_cdc_message("shop_order", "UPDATE", step, order)]
        )
        await_queries(
            orders.feed_sales_board(spark, feed, sites, work.path("board"), run)
        )
        return values(
            orders.SALES_DASHBOARD.at(work.path("board")).read(spark).drop("day")
        )

    assert update_dashboard(1, "paid") == [(1, 1, 1, 50)]
    assert update_dashboard(2, "refunded") == []


def test_dedup_state_expires_and_dropped_duplicates_do_not_extend_ttl(
    spark, tables, work, run
):
    other_messages = [make_cdc_message("other", "INSERT", es) for es in range(50)]
    for hour in (0, 20, 40, 60, 75, 200, 201):
        duplicate = make_cdc_message("t", "INSERT", 1, {"id": 1}, hours=hour) | {
            "msg_id": 1000 + hour
        }
        feed = tables.add("binlog_feed", [duplicate, *other_messages])
        query = changes.extract_binlog(
            spark, feed, work.path("out"), work.path("bad"), run
        )
        other_messages = []
        await_queries(query)
    assert values(
        changes.EXTRACTED_CHANGES.at(work.path("out")).read(spark), "msg_id"
    ) == [1000, 1040, 1075, 1200]
    assert count_state_rows(query) == 2


def test_dedup_scans_and_groups_payloads_once_per_batch(
    spark, tables, run, monkeypatch
):
    scan_counts = []
    shuffle_counts = []
    original_keep_spaced = redelivery.keep_spaced

    def spy_keep_spaced(df, *args, **kwargs):
        scan_counts.append(len(get_executed_plan_nodes(df, "Scan parquet")))
        return original_keep_spaced(df, *args, **kwargs)

    def record_shuffle_count(batch_df, batch_id):
        shuffle_counts.append(len(get_executed_plan_nodes(batch_df, "Exchange")))

    monkeypatch.setattr(redelivery, "keep_spaced", spy_keep_spaced)
    for _ in range(2):
        feed = tables.add("binlog_feed", [message("again")] * 2)
        await_queries(
            redelivery.foreach_deduplicated_batch(
                run, feed.stream(spark), HOUR, record_shuffle_count
            )
        )
    assert (scan_counts, shuffle_counts) == ([0, 1], [0, 0])


@pytest.mark.usefixtures("as_if_huge")
def test_dedup_handles_null_and_empty_payloads_and_duplicate_ids(spark, tables, run):
    def record_ids(batch_df, batch_id):
        ids_per_batch.append(values(batch_df, "msg_id"))

    ids_per_batch = []
    first_batch = [
        (1, None, 0),
        (2, None, 1),
        (3, "", 0),
        (4, "a", 0),
        (4, "a", 0),
        (None, "b", 0),
    ]
    for batch in (
        first_batch,
        [(5, None, 59), (6, None, 60), (7, "", 59), (None, "a", 59)],
    ):
        feed = tables.add(
            "binlog_feed",
            [
                message(text, minutes=minute) | {"msg_id": n}
                for n, text, minute in batch
            ],
        )
        await_queries(
            redelivery.foreach_deduplicated_batch(
                run, feed.stream(spark), HOUR, record_ids
            )
        )
    assert ids_per_batch == [[None, 1, 3, 4, 4], [6]]


@pytest.mark.parametrize("data", ["awkward_tables", "sample"])
@pytest.mark.usefixtures("as_if_huge")
def test_keyed_topic_preserves_shard_and_order_per_key_and_drops_stale_changes(
    spark, request, data
):
    data_dir = request.getfixturevalue(data).folder
    messages_df = upserts.keyed_change_topic_job(spark, data_dir)
    assert assert_matches_sql(
        messages_df.drop("shard").toArrow(), connect(data_dir), expected.KEYED_MESSAGES
    )
    shard_assignments = set(values(messages_df, "table_name", "row_id", "shard"))
    assert len(shard_assignments) == len({row[:2] for row in shard_assignments})
    assert len(shard_assignments) < 200 or {row[2] for row in shard_assignments} == set(
        range(12)
    )


def test_delete_emits_tombstone_and_layout_change_is_rejected(spark, tables, work, run):
    rows = [
        make_cdc_message("t", op, es, {"a": 1, "b": 2})
        for op, es in (("INSERT", 1), ("DELETE", 3), ("UPDATE", 2))
    ]
    args = (
        spark,
        tables.add("binlog_feed", rows),
        work.path("topic"),
        work.path("bad"),
        run,
        ("a", "b"),
    )
    await_queries(upserts.publish_keyed_changes(*args))
    key = '{"table":"t","row":{"a":1,"b":2}}'
    published_df = upserts.KEYED_CHANGES.at(work.path("topic")).read(spark)
    assert values(published_df, "es", "key", "row_values") == [
        (1, key, [("a", "1"), ("b", "2")]),
        (3, key, None),
    ]
    with pytest.raises(ValueError, match="was started with layout"):
        upserts.publish_keyed_changes(*args, shards=6)
