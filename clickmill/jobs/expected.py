"""DuckDB SQL fragments that each package's `expected` module uses to define its jobs' expected results.

The queries implement the rules as simply as possible and share no code with the jobs, so the tests
compare two independent implementations. They read one view per table.
"""

VALID_MILLIS_RANGE = "BETWEEN 0 AND 253402300799999"
VALID_SECONDS_RANGE = "BETWEEN 0 AND 253402300799"

VISITORS = "count(DISTINCT user_id) FILTER (user_id > 0)"
BUYERS = "count(DISTINCT user_id) FILTER (user_id > 0 AND event_type = 'pay')"


def epoch_date_sql(epoch_ms: str) -> str:
    return f"CAST(epoch_ms({epoch_ms}) AS DATE)"


def floor_time_sql(epoch_ms: str, step_ms: int) -> str:
    """Return SQL that floors epoch milliseconds to a multiple of `step_ms`, as a timestamp."""
    return f"epoch_ms({epoch_ms} // {step_ms} * {step_ms})"


def total(expression: str) -> str:
    return f"CAST(coalesce(sum({expression}), 0) AS BIGINT)"


def messages(feed: str) -> str:
    """Select a feed with an added `doc` column: the payload if it is a single JSON object, otherwise null."""
    return f"""(SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END END AS doc FROM {feed})"""


def json_field_sql(name: str, doc: str = "doc") -> str:
    """Return SQL that extracts a field from a JSON object, using the last occurrence of a duplicate key."""
    return f"list_reverse(json_extract({doc}, '$.*'))[list_position(list_reverse(json_keys({doc})), '{name}')]"


def json_integer_sql(name: str, doc: str = "doc") -> str:
    return f"TRY_CAST(regexp_extract(({json_field_sql(name, doc)}) ->> '$', '^-?[0-9]+$') AS BIGINT)"


def text(name: str, doc: str = "doc") -> str:
    return f"CASE WHEN json_type({json_field_sql(name, doc)}) = 'VARCHAR' THEN ({json_field_sql(name, doc)}) ->> '$' END"


def primary_site_rows_sql(sites: str = "site_zones") -> str:
    return f"(SELECT * FROM {sites} QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY mapping_id) = 1)"


def row_changes_sql(feed: str = "binlog_feed") -> str:
    """Select one row per changed database row, with its before and after images as JSON objects."""
    return f"""(
    SELECT *, json_extract({json_field_sql("old")}, row_index) AS former
    FROM (
        SELECT *, unnest(elements) AS element, CAST(generate_subscripts(elements, 1) - 1 AS INT) AS row_index
        FROM (
            SELECT msg_id, arrived_at, doc, {text("table")} AS table_name, {text("type")} AS binlog_type,
                {json_integer_sql("es")} AS es, json_extract({json_field_sql("data")}, '$[*]') AS elements
            FROM {messages(feed)}
        )
        WHERE binlog_type IN ('INSERT', 'UPDATE', 'DELETE')
    ))"""


def changes(
    table: str, integer_columns: tuple[str, ...], string_columns: tuple[str, ...] = ()
) -> str:
    """Select a table's change events that have an id and a commit time. `place` numbers them from oldest to newest."""
    select_exprs = [
        f"{json_integer_sql(name, 'element')} AS {name}"
        for name in ("id", *integer_columns)
    ]
    select_exprs += [f"{text(name, 'element')} AS {name}" for name in string_columns]
    return f"""(
    SELECT *, row_number() OVER (ORDER BY es, msg_id, row_index) AS place
    FROM (
        SELECT es, msg_id, row_index, arrived_at, binlog_type = 'DELETE' AS is_delete, {", ".join(select_exprs)}
        FROM {row_changes_sql()} WHERE table_name = '{table}'
    )
    WHERE id IS NOT NULL AND es IS NOT NULL)"""


def final_snapshot_sql(changes_sql: str) -> str:
    """Select the latest version of each row from a `changes` query, excluding deleted rows."""
    return f"""(SELECT * FROM {changes_sql}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1 AND NOT is_delete)"""


ARRIVAL_MILLIS = "(epoch_us(arrived_at) // 1000)"
ARRIVAL_DAY = epoch_date_sql(ARRIVAL_MILLIS)

DATED_ACTIONS = f"(SELECT *, {epoch_date_sql('ts')} AS day FROM app_actions WHERE ts {VALID_MILLIS_RANGE})"

CURRENT_PRODUCTS = f"""(
    SELECT doc, merchandise_id, binlog_ts
    FROM (
        SELECT *, {json_integer_sql("merchandise_id")} AS merchandise_id, {json_integer_sql("binlog_ts")} AS binlog_ts
        FROM {messages("product_docs")}
    )
    WHERE merchandise_id IS NOT NULL AND binlog_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchandise_id ORDER BY binlog_ts DESC, msg_id DESC) = 1
        AND {json_integer_sql("deleted")} IS DISTINCT FROM 1)"""
