import gzip

import pytest

from clickmill.catalog import ensure_table
from clickmill.jobs.binlog import changes, orders
from clickmill.jobs.delivery.database import get_embedded_database_url
from clickmill.session import settings
from clickmill.sinks.append import AppendTable
from clickmill.sources.shop import create_table_source, create_source
from clickmill.streaming.run import await_queries
from tests.support.tables import at, make_cdc_message, message, ms, values

KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)


def test_configuring_source_does_not_mutate_original(spark, tables):
    source = tables.add(
        "event_feed", [message(str(hour), hours=hour) for hour in range(4)]
    )
    copy = source.starting_at(at(hours=1)).with_options(maxFilesPerTrigger=1)
    assert values(copy.read(spark, end=at(hours=3)), "payload") == ["1", "2"]
    assert (source.start, source.options, source.read(spark).count()) == (None, {}, 4)
    assert (copy.options, copy.unthrottled().options) == (
        {"maxFilesPerTrigger": "1"},
        {},
    )


def test_text_source_batch_and_streaming_reads_match(spark, tmp_path, work, run):
    # The second line is intentionally invalid UTF-8.
    (tmp_path / "access.log").write_bytes(b"a|b\n\xff\n")
    (tmp_path / "access.log.1.gz").write_bytes(gzip.compress(b"a|b\n"))
    source = create_table_source("access_log", f"lines:{tmp_path}")
    sink = AppendTable(source.schema).at(work.path("log"))
    await_queries(run.append(source.stream(spark), sink))
    assert values(source.read(spark), "log_line") == ["a|b", "a|b", "�"]
    assert len(set(values(source.read(spark), "msg_id"))) == 3
    assert values(sink.read(spark)) == values(source.read(spark))
    ensure_table(spark, work.name, source)
    assert spark.table(work.name).count() == 3


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path):
    (tmp_path / "events").write_text(
        "".join(f"{number // 3:04}\n" for number in range(900))
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    with settings(spark, small_split_conf):
        lines = dict(
            values(
                create_table_source("event_feed", f"lines:{tmp_path}").read(spark),
                "msg_id",
                "payload",
            )
        )
    assert list(lines.values()) == (tmp_path / "events").read_text().split()


def test_text_binlog_ingestion_preserves_order_and_removes_duplicates(
    spark, tmp_path, work, run
):
    insert_delete_pairs = [
        make_cdc_message("shop_order", op, 1, {"id": order_id})
        for order_id in range(20)
        for op in ("INSERT", "DELETE")
    ]
    duplicates = [make_cdc_message("t", "INSERT", 1, {"id": 1})] * 3
    (tmp_path / "log").write_text(
        "\n".join(row["payload"] for row in insert_delete_pairs + duplicates)
    )
    source = create_table_source("binlog_feed", f"lines:{tmp_path}")
    await_queries(
        changes.extract_binlog(
            spark, source, work.path("tables"), work.path("bad"), run.part("extract")
        ),
        orders.mirror_orders(spark, source, work.path("orders"), run.part("mirror")),
    )
    assert (
        changes.EXTRACTED_CHANGES.at(work.path("tables"))
        .read(spark)
        .filter("table_name = 't'")
        .count()
        == 1
    )
    assert orders.ORDER_MIRROR.at(work.path("orders")).read(spark).isEmpty()


def test_time_bounds_map_to_kafka_reader_options():
    source = create_table_source("event_feed", "kafka://broker.example:9092/events")
    base_options = {
        "subscribe": "events",
        "kafka.bootstrap.servers": "broker.example:9092",
    }
    assert source.reader_options() == base_options | {"startingOffsets": "earliest"}
    assert source.with_options(
        startingOffsets="latest"
    ).reader_options() == base_options | {"startingOffsets": "latest"}
    bounded_options = source.starting_at(at()).reader_options(at(days=1))
    assert (
        bounded_options["startingTimestamp"],
        bounded_options["endingTimestamp"],
    ) == (str(ms()), str(ms(days=1)))
    with pytest.raises(ValueError, match="not of the form"):
        create_table_source("event_feed", "kafka://events")


def test_kafka_records_are_converted_to_source_schema(spark):
    records_df = spark.createDataFrame(
        [(b"k", b'{"tid":5}', 3, 2, at()), (None, None, 4, 2, at())],
        KAFKA_RECORD_SCHEMA,
    )
    assert values(
        create_table_source("access_log", "kafka://b/t").messages(records_df)
    ) == [
        (2 * 65536 + 3, at(), 3, "k", '{"tid":5}'),
        (2 * 65536 + 4, at(), 4, None, None),
    ]
    assert values(
        create_table_source("ad_conversions", "kafka://b/t").messages(records_df), "tid"
    ) == [None, 5]
    assert values(
        create_source("kafka://b/t", "message BINARY", is_text=False).messages(
            records_df
        )
    ) == [None, b'{"tid":5}']


def test_jdbc_source_reads_current_table_contents(spark, tables, work):
    url = get_embedded_database_url(spark)
    sites_df = tables.add("site_zones", [{"mapping_id": 1, "site_name": "a"}]).read(
        spark
    )
    source = create_table_source("site_zones", url).with_options(dbtable=work.name)
    for expected_count in (1, 2):
        sites_df.write.jdbc(url, work.name, "append")
        assert (
            values(source.read(spark)) == [(1, None, "a", None, None)] * expected_count
        )
    ensure_table(spark, work.name, source)
    assert spark.table(work.name).count() == 2
