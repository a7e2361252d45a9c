import datetime as dt
import json
import random
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmill.catalog import (
    ensure_database,
    ensure_table,
    ensure_table_like,
    overwrite_by_name,
)
from clickmill.functions.times import HOUR
from clickmill.jobs.delivery.database import get_embedded_database_url
from clickmill.sinks.append import AppendTable
from clickmill.sinks.daily import DailyTable, DateRange
from clickmill.sinks.keyed import RetentionPolicy, KeyedTable
from clickmill.sinks.reclaim import FolderTracker
from clickmill.sinks.topic import Topic, resolve_connector
from clickmill.storage import Location
from tests.support.tables import values

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2025, 3, day) for day in (3, 4, 5))

VERSIONED_TABLE = KeyedTable("id INT, version INT, name STRING", ("id",), ("version",))


def df_from_sql_values(spark, columns, *rows):
    """Build a single-partition DataFrame from rows written as SQL VALUES expressions."""
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} AS t({columns})"
    ).coalesce(1)


def inject_last_task_failure(df):
    return df.filter("id < 99 OR isnull(raise_error('made-up failure'))")


def inject_transient_task_failure(df):
    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id == 99 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return True

    return df.filter(fail_on_first_attempt("id"))


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_batch_write_is_atomic_and_idempotent(spark, work, partition_by):
    table = AppendTable("id BIGINT, part BIGINT", partition_by=partition_by).at(
        work.root
    )
    df = spark.range(0, 100, 1, 2).selectExpr("id % 3 AS part", "id")
    with pytest.raises(Exception, match="made-up failure"):
        table.write(inject_last_task_failure(df), 0)
    assert table.read(spark).isEmpty()
    table.write(inject_transient_task_failure(df), 0)
    table.write(df, 0)
    assert values(table.read(spark)) == [(n, n % 3) for n in range(100)]


def test_append_raises_on_missing_column(spark, work):
    with pytest.raises(AnalysisException):
        AppendTable("id BIGINT, name STRING").at(work.root).append(spark.range(1))


def test_stale_upsert_does_not_overwrite_newer_row_or_tombstone(spark, work):
    table = VERSIONED_TABLE.at(work.root)
    columns = "id, version, name, _deleted"
    table.write(
        df_from_sql_values(
            spark,
            columns,
            "1, 5, 'a', false",
            "2, 5, 'b', false",
            "NULL, 5, 'c', false",
        ),
        0,
    )
    table.write(
        df_from_sql_values(
            spark,
            columns,
            "1, 6, NULL, false",
            "2, 6, 'b', true",
            "NULL, 4, 'stale', false",
        ),
        1,
    )
    table.write(df_from_sql_values(spark, columns, "2, 5, 'stale', false"), 2)
    table.write(df_from_sql_values(spark, columns, "2, 9, 'given again', false"), 2)
    assert values(table.read(spark)) == [(None, 5, "c"), (1, 6, None)]
    assert values(table.read(spark, before=1), "name") == ["a", "b", "c"]
    assert values(table.changes(spark, 1).dropna(subset="id")) == [
        (1, 5, "a", -1),
        (1, 6, None, 1),
        (2, 5, "b", -1),
    ]
    assert values(table.upsert_records(spark, 1)) == [
        ('{"id":1}', '{"id":1,"version":6}'),
        ('{"id":2}', None),
        ("{}", '{"version":5,"name":"c"}'),
    ]


def test_compaction_preserves_table_contents(spark, work):
    table = VERSIONED_TABLE.at(work.root)
    rng = random.Random(1)
    latest = {}
    for batch_id in range(34):
        key, version, deleted = rng.randrange(8), rng.randrange(5), rng.random() < 0.3
        batch_df = df_from_sql_values(
            spark,
            "id, version, name, _deleted",
            f"{key}, {version}, '{batch_id}', {deleted}",
        )
        table.write(batch_df, batch_id)
        latest[key] = max(latest.get(key, ()), (version, batch_id, deleted))
    superseded = table.superseded_folders(spark)
    assert len(superseded) == 32
    for folder in superseded:
        Location(spark, folder).remove()
    expected = [
        (key, version, str(batch_id))
        for key, (version, batch_id, deleted) in latest.items()
        if not deleted
    ]
    assert values(table.read(spark)) == sorted(expected)


def test_retention_policy_removes_expired_rows(spark, work):
    table = KeyedTable(
        "id INT, seen TIMESTAMP", ("id",), expiry=RetentionPolicy("seen", 2 * HOUR)
    ).at(work.root)
    for hour in range(17):
        table.write(
            df_from_sql_values(
                spark, "id, seen", f"{hour}, timestamp_seconds({hour * 3600})"
            ),
            hour,
        )
    assert values(table.read(spark), "id") == [13, 14, 15, 16]


def test_cleanup_bounds_storage_and_preserves_previous_run_folders(spark, work):
    table = KeyedTable(
        "id INT, seen TIMESTAMP", ("id",), expiry=RetentionPolicy("seen", 2 * HOUR)
    ).at(work.root)
    table.write(df_from_sql_values(spark, "id, seen", "0, timestamp_seconds(0)"), 0)
    tracker = FolderTracker(grace=0 * HOUR)
    root = Location(spark, work.root)
    sizes = []
    for hour in range(1, 50):
        with tracker.writing():
            table.write(
                df_from_sql_values(
                    spark, "id, seen", f"{hour}, timestamp_seconds({hour * 3600})"
                ),
                hour,
            )
        assert len(root.names("batches-")) <= 17
        sizes.append(root.total_size())
    assert max(sizes[30:]) <= 1.01 * max(sizes[15:30])
    assert table.superseded_folders(spark) == [f"{work.root}/batches-{0:010d}-{0:010d}"]


def test_superseded_folders_are_retained_during_grace_period(spark, work):
    tracker = FolderTracker(grace=HOUR)
    old_folder = Location(spark, work.path("old"))
    with tracker.writing():
        old_folder.ensure_folder()
        tracker.published(old_folder)
        tracker.replaced([old_folder])
    assert old_folder.exists()


def test_rows_expire_by_age_regardless_of_batch_count(spark, work):
    table = KeyedTable(
        "id INT, seen TIMESTAMP", ("id",), expiry=RetentionPolicy("seen", 30 * HOUR)
    ).at(work.root)
    for batch_id in range(3):
        table.write(
            df_from_sql_values(
                spark,
                "id, seen",
                f"{batch_id}, timestamp_seconds({batch_id * 10 * 86_400})",
            ),
            batch_id,
        )
    assert values(table.read(spark), "id") == [1, 2]


def test_add_accumulates_deltas_and_deletes_empty_rows(spark, work):
    table = KeyedTable("id INT, n BIGINT", ("id",)).at(work.root)
    for batch_id, rows in (
        (0, ["1, 2", "NULL, 3"]),
        (1, ["1, -2", "NULL, 1"]),
        (1, ["1, -2", "NULL, 1"]),
    ):
        table.add(
            df_from_sql_values(spark, "id, n", *rows),
            batch_id,
            ["n"],
            empty_when="n = 0",
        )
    assert values(table.read(spark)) == [(None, 4)]


def test_replace_days_overwrites_only_specified_partitions(spark, work):
    table = DailyTable("day DATE, id BIGINT").at(work.root)
    table.replace_days(
        df_from_sql_values(
            spark,
            "day, id",
            *(f"DATE'{day}', 1" for day in (MONDAY, TUESDAY, WEDNESDAY)),
        )
    )
    snapshot_df = table.read(spark)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_days(
            inject_last_task_failure(spark.range(100).withColumn("day", F.lit(MONDAY)))
        )
    assert table.replace_days(
        df_from_sql_values(spark, "day, id", f"DATE'{TUESDAY}', 2"),
        DateRange(TUESDAY, WEDNESDAY),
    ) == [TUESDAY]
    assert values(snapshot_df, "id") == [1, 1, 1]
    assert values(table.read(spark)) == [(MONDAY, 1), (TUESDAY, 2)]
    assert table.superseded_folders(spark) == [
        f"{work.root}/load=0/day={day}" for day in (TUESDAY, WEDNESDAY)
    ]
    table.replace_days(table.read(spark).limit(0), DateRange())
    assert table.read(spark).isEmpty()


def test_file_topic_distributes_json_lines_evenly_across_writers(spark, work):
    topic = Topic(work.root, writers=3)
    topic.write(spark.range(3000).selectExpr("id * 3 AS msg_id", "'{}' AS payload"), 0)
    writer_counts = values(topic.read(spark).groupBy("writer").count())
    assert [writer for writer, count in writer_counts if abs(count - 1000) < 100] == [
        0,
        1,
        2,
    ]
    assert json.loads(spark.read.text(work.root).first().value).keys() == {
        "msg_id",
        "payload",
    }


def test_topic_builds_keyed_records_and_resolves_kafka_connector(spark):
    records_df = Topic("console", writers=3).records(
        spark.range(2).selectExpr("id AS msg_id", "'{}' AS payload")
    )
    assert values(records_df) == [("0", "{}"), ("1", "{}")]
    assert resolve_connector("kafka://a:1,b:2/clicks") == (
        "kafka",
        {"topic": "clicks", "kafka.bootstrap.servers": "a:1,b:2"},
    )


def test_catalog_table_overwrite_matches_columns_by_name(spark, tables, work):
    template_table = f"{work.name}.students"
    target_table = f"{work.name}.copy"
    for age in (18, 19):
        ensure_database(spark, work.name, work.root)
        ensure_table(spark, template_table, tables.add("students"))
        ensure_table_like(spark, target_table, template_table)
        overwrite_by_name(
            df_from_sql_values(spark, "age, student_id", f"{age}, 7"), target_table
        )
    with pytest.raises(ValueError, match="has no column shoe_size"):
        overwrite_by_name(
            df_from_sql_values(spark, "age, shoe_size", "1, 2"), target_table
        )
    assert values(spark.table(target_table)) == [(7, None, None, 19)]
