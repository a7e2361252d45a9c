import time

import pytest

from clickmill import cli
from clickmill.functions.times import MINUTE, SECOND
from clickmill.jobs.scripts.running import CAMPAIGN_ZONES
from clickmill.streaming.run import await_queries
from clickmill.streaming.sql_script import get_declared_tables, start_script
from tests.support.tables import message, values

SEARCHES_SCRIPT = """
CREATE TABLE IF NOT EXISTS log (who BIGINT, query STRING) USING csv
TBLPROPERTIES (kind = 'delimited', feed = '${log}', text = 'log_line', delimiter = ';'); -- a comment; it's no statement
CREATE TABLE IF NOT EXISTS terms (note STRING, term STRING, who BIGINT) USING parquet TBLPROPERTIES (kind = 'append');
CREATE TABLE IF NOT EXISTS latest (who BIGINT, query STRING, msg_id BIGINT) USING parquet
TBLPROPERTIES (kind = 'keyed', key = 'who', version = 'msg_id');
"""


def test_each_statement_uses_own_start_time_and_resumes_from_checkpoint(
    spark, tables, tmp_path, work
):
    script = tmp_path / "searches.sql"
    script.write_text(
        f"""{SEARCHES_SCRIPT}
        SET start = 2025-03-03T01:00;
        insert into terms (who, term) SELECT who, query_params(query)['q'] FROM log;
        /* from the earliest message; */ INSERT INTO latest SELECT who, query, msg_id FROM log"""
    )
    for lines in (
        {0: "1;q=old", 1: "2;q=a+b", 2: "no fields"},
        {3: "2;q=c", 4: "2;q=d"},
    ):
        log = tables.add(
            "access_log",
            [
                message(None, hours=hour) | {"log_line": line}
                for hour, line in lines.items()
            ],
        )
        command = f"""run-sql-script --script {script} --variables log={log.location}
            --name {work.name} --checkpoint {work.path("checkpoint")} --until caught-up"""
        cli.main(command.split())
    declared_tables = get_declared_tables(spark, work.name)
    assert values(declared_tables["terms"].appended.read(spark)) == [
        (None, term, 2) for term in ("a b", "c", "d")
    ]
    assert values(declared_tables["latest"].keyed.read(spark), "who", "query") == [
        (1, "q=old"),
        (2, "q=d"),
    ]


@pytest.mark.parametrize(
    ("statements", "complaint"),
    [
        (
            "INSERT INTO terms (who) SELECT count(*) FROM log GROUP BY query",
            "is append-only",
        ),
        ("INSERT INTO log SELECT who, term FROM terms", "takes no rows"),
        ("INSERT INTO terms (whom) SELECT who FROM log", "has no column whom"),
        ("INSERT OVERWRITE terms SELECT * FROM terms", "is started by INSERT INTO"),
        (
            "INSERT INTO terms (who) SELECT who FROM log;" * 2,
            "two statements are the consumer terms",
        ),
    ],
)
def test_rejects_invalid_statements_without_changing_session_state(
    spark, tables, run, statements, complaint
):
    original_state = spark.conf.getAll, spark.catalog.currentDatabase()
    with pytest.raises(ValueError, match=complaint):
        start_script(
            spark,
            SEARCHES_SCRIPT + statements,
            run,
            {"log": tables.add("access_log").location},
            MINUTE,
        )
    assert (spark.conf.getAll, spark.catalog.currentDatabase()) == original_state


def test_running_queries_apply_dimension_updates_to_new_rows_only(
    spark, tables, work, live_run
):
    def ingest_click():
        tables.add("action_feed", [message({"userId": 8, "siteId": 1, "grouponId": 5})])
        for query in queries:
            query.processAllAvailable()

    inputs = {name: tables.add(name).location for name in ("action_feed", "site_zones")}
    queries = start_script(
        spark, CAMPAIGN_ZONES, live_run, inputs | {"output": work.root}, SECOND / 10
    )
    try:
        ingest_click()
        tables.add("site_zones", [{"site_id": 1, "zone_id": 3}] * 2)
        time.sleep(3)
        ingest_click()
        totals_df = get_declared_tables(spark, work.name)["campaign_zones"].keyed.read(
            spark
        )
        assert values(totals_df) == [(5, None, 1, 0, None), (5, 3, 2, 0, None)]
    finally:
        for query in queries:
            query.stop()
        await_queries(*queries)
