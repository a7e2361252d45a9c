"""Edge-case rows for every rule, plus skewed keys that account for a third of their table.

All data is synthetic, including the corrupted lines and payloads.
"""

from __future__ import annotations

import itertools

from clickmill.jobs.weblog.records import TRACKING_HOST
from clickmill.sources.shop import SCHEMAS
from tests.support.tables import Tables, at, make_cdc_message, message, ms

LOWEST, HIGHEST = -(2**63), 2**63 - 1

QUERY_STRINGS = (
    "userid=42&eventType=view&site_id=7&lat=30.5",
    r"a=1&b=\xE5\xAE\xB6&a=2&c=&d=1=2&=e&f=x=&g&h=a+b&i==1&&=",
    r"userid=%35&eventType=\xE5\xAE\xB6&site_id=q",
    r"userid=9&userid=\x3&site_id=8&site_id=&orderid=1&orderid=2=3",
    r"userid=\x2B12&site_id=+12&orderid=12+&live_id=-0&activeid=007&grouponid=\x31\x32",
    "userid=9223372036854775807&site_id=9223372036854775808&orderid=-9223372036854775808",
    r"userid=１２&site_id=1.0&orderid=1e3&activeid=12\x0A&live_id=0x1F",
    "lat=1e999&lon=NaN",
    "lat=-.5e-1&lon=5.",
    "lat=1d&lon=Infinity",
    "UserId=5&xuserid=6&x=userid=7&userid",
    r"eventType=search&searchTag=\xE5\xAE&userid=11",
    r"eventType=\x73earch&search%Tag=+a\x26b\x3Dc\x2541\xFF\xF0\x9F\x98\x80+&userid=-3",
    r"eventType=search&searchTag=a\xzz",
    r"couponid=\X41\\x41&to_areaname=\x-1&fromType=\x+1",
    "eventType=pay&userid=12&site_id=7&"
    + "&".join(f"p{n}={n}" for n in range(400))
    + "&site_id=3001",
    "-",
    "%%",
)

NON_OBJECT_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "17",
    '"ping"',
    "[]",
    '[{"key":"find"}]',
    "{'key':'find'}",
    '{"key":"find"',
    '{"key":"find"} x',
    '{"key":"find"}{"key":"find"}',
    '{"key":"find"},{"key":"find"}',
    '{"key":"find"}]',
    '{"key":"find"}}',
    '{"key":"fi\nnd"}',
    '{"key":01}',
    "{key:1}",
)

EDGE_CASE_JSON_VALUES = (
    *(
        "12",
        '"12"',
        "-12",
        '"-12"',
        '" 12"',
        "12.0",
        '"12.0"',
        "12.50",
        "1e2",
        "0.000001",
        "true",
        "null",
        '""',
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "[12]",
        "[]",
        '{"a":1,"a":[2.0,null]}',
        r'"\u5bb6 \"1.0\"\\\n"',
    ),
)

EDGE_CASE_STRINGS = (
    *(None, "", " ", " a ", "null", "NULL", r"\N"),
    *('"', '""', 'a,"b"', "a\\", '\\"', "a\nb", "a\r\nb", "\r", "#é家😀"),
)


def log_line(query_string: str, **overrides: str) -> str:
    """Build an access log line for a tracking request, with optional field overrides."""
    fields = {
        "remote_addr": "10.0.0.9",
        "host": TRACKING_HOST,
        "request_time": "0.001",
        "time_local": "-",
    }
    fields |= {
        "msec": "1740960070.350",
        "request": "GET /a.gif HTTP/1.1",
        "rest": "200|43|-|-|ua|-|-|512",
    }
    return "|".join([*(fields | overrides).values(), query_string])


def build(sample: Tables, target: Tables) -> Tables:
    """Populate `target` with the rows from `sample` plus the edge-case rows."""
    for name in SCHEMAS:
        edge_rows = [
            {"arrived_at": at(hours=n * 7 % 170), **row}
            for n, row in enumerate(_ROW_BUILDERS[name]())
        ]
        rows = sorted(
            sample.rows(name) + edge_rows, key=lambda row: row.get("arrived_at", at())
        )
        target.add(
            name, (row | {"msg_id": msg_id} for msg_id, row in enumerate(rows, 1))
        )
    return target


def _access_log() -> list[dict]:
    query = QUERY_STRINGS[0]
    lines = [
        log_line(text)
        for text in (*QUERY_STRINGS, query, "", "|", "|x", f"{query}|", f"{query}|x")
    ]
    lines += [
        log_line(query, remote_addr=address)
        for address in ("127.0.0.1", "127.0.0.15", "127.%0.0.1", "", '"a')
    ]
    lines += [
        log_line(query, host=host)
        for host in ("other.example", TRACKING_HOST.upper(), f"%{TRACKING_HOST}")
    ]
    lines += [
        log_line(query, request=text)
        for text in ("HEAD / HTTP/1.0", "GET / HTTP/1.0", "OPTIONS *", "GET /")
    ]
    lines += [
        log_line(query, msec=msec)
        for msec in ("", "-", "-1.000", "1.2.3", "9" * 14, "9" * 15, "1%0.000")
    ]
    lines += [
        log_line(query, request_time=seconds)
        for seconds in ("", "3", "3.", ".5", "1e3")
    ]
    lines += [None, "", "|" * 14, log_line(query).partition("|")[2]]
    lines += [
        log_line(f"userid={100 + n % 40}&site_id=7&eventType=view&n={n}")
        for n in range(250)
    ]
    return [
        {"log_line": line, "shard": n % 2, "msg_key": (None, "7", "é", "")[n % 4]}
        for n, line in enumerate(lines)
    ]


def _edge_case_payloads(template: str) -> list[dict]:
    return [
        {"payload": text}
        for text in (
            *NON_OBJECT_PAYLOADS,
            " {}\n",
            *(template.replace("?", v) for v in EDGE_CASE_JSON_VALUES),
        )
    ]


def _action_feed() -> list[dict]:
    return [
        *_edge_case_payloads(
            '{"ts":?,"userId":1,"userId":99,"eventType":?,"siteId":?,"SiteId":3,"grouponId":?}'
        ),
        *(
            message({"userId": user, "siteId": site})
            for user in (7, 8)
            for site in (7, 12, None, 2**32 + 7, -(2**31))
        ),
    ]


def _event_feed() -> list[dict]:
    names = (
        "Os",
        "os",
        "a.b",
        "a b",
        "a_b",
        "家",
        "",
        "`",
        "'",
        "${x}",
        "\\",
        "others",
        "msg_id",
        "Key",
        "_overflow",
    )
    return [
        *_edge_case_payloads(
            '{"key":?,"uid":?,"qty":?,"never":null,"twice":1,"twice":?}'
        ),
        *_edge_case_payloads(
            '{"key":"pay_done","pay":{"method":?,"cents":1,"cents":"-5"},"lines":[{"qty":2},?]}'
        ),
        *_edge_case_payloads('{"key":"pay_done","pay":?,"lines":?}'),
        message(
            {
                "key": "pay_done",
                "pay": {"cents": 2.0},
                "lines": [{"qty": 1.0}, {"qty": "3"}, {"qty": True}],
            }
        ),
        message({"key": "sign_in", **{name: name for name in names}}, days=5),
        message(
            {"key": "find ", "\uffff": 1, "😀": 2, **{f"q{n}": n for n in range(60)}}
        ),
        *(
            message({"key": "odd"}, days=day, microseconds=offset)
            for day in (1, 2, 3)
            for offset in (-1, 0)
        ),
    ]


def _binlog_feed() -> list[dict]:
    def make_order(order_id: object, status: object, **overrides: object) -> dict:
        return {
            "id": order_id,
            "user_id": 9,
            "site_id": 7,
            "amount": 50,
            "status": status,
            "created_ms": ms(),
        } | overrides

    def make_item_change(op: str, es: int, price: object, **arrival: float) -> dict:
        return make_cdc_message(
            "merchandise",
            op,
            es,
            {"id": 5, "price": price, "soldout": es % 2},
            **arrival,
        )

    def make_site_change(
        op: str, es: int, mapping_id: int, site_id: object, **arrival: float
    ) -> dict:
        row = {
            "id": mapping_id,
            "site_id": site_id,
            "site_name": f"as of {es}",
            "zone_id": es,
        }
        return make_cdc_message("site_zones", op, es, row, **arrival)

    moved_order = make_order(2, "paid", site_id=12)
    redelivery_hours = (0, 0, 29, 30, 59, 61, 90, 91)
    return [
        *_edge_case_payloads(
            '{"table":"shop_order","type":"INSERT","es":?,"ts":?,"database":?,"data":[{"id":"9"}]}'
        ),
        *_edge_case_payloads(
            '{"table":"shop_order","type":"UPDATE","es":5,"data":?,"old":?}'
        ),
        *_edge_case_payloads('{"table":?,"type":"INSERT","es":5,"data":[{"id":"8"}]}'),
        message(
            r'{"table":"shop\u005forder","type":"INSERT","es":"5","data":[{"id":"6","id":"7"},null]}'
        ),
        make_cdc_message(
            "shop_order",
            "INSERT",
            1,
            make_order(1, "paid"),
            make_order(2, "paid"),
            make_order(2, "shipped"),
            make_order(None, "paid"),
        ),
        make_cdc_message("shop_order", "DELETE", 9, make_order(1, "paid"), days=3),
        make_cdc_message("shop_order", "UPDATE", 5, make_order(1, "shipped"), days=6),
        make_cdc_message(
            "shop_order",
            "UPDATE",
            6,
            moved_order,
            make_order(3, None),
            old=[{"site_id": None}],
            days=3,
        ),
        make_cdc_message(
            "shop_order",
            "UPDATE",
            6,
            make_order(2, "refunded", amount="x", coupon_id=""),
            old=[{}, {}],
            days=6,
        ),
        make_cdc_message(
            "shop_order",
            "UPDATE",
            7,
            make_order(4, "paid", amount=None, user_id=0, site_id=None),
            days=6,
        ),
        make_cdc_message("shop_order", "insert", 8, make_order(5, "paid")),
        make_cdc_message("../a=b", "INSERT", 8, make_order(5, "paid")),
        *(
            make_cdc_message(
                "shop_order", "INSERT", 2, make_order(10, "paid"), hours=hours
            )
            for hours in redelivery_hours
        ),
        *(
            make_item_change(
                ("UPDATE", "DELETE")[n % 11 == 0],
                n * 37 % 90,
                (1, 1, 2, None)[n % 4],
                hours=n,
            )
            for n in range(170)
        ),
        make_site_change("UPDATE", 5, -2, 12, hours=20),
        make_site_change("DELETE", 7, -1, 7, hours=70, microseconds=1),
        make_site_change("UPDATE", 6, -1, 7, hours=80),
        make_site_change("INSERT", 8, -9, 7, hours=130),
        make_site_change("UPDATE", 9, -9, "x", hours=150),
    ]


def _product_docs() -> list[dict]:
    def make_document(
        item_id: int, version: int, deleted: object, **arrival: float
    ) -> dict:
        fields = {
            "merchandise_id": item_id,
            "binlog_ts": version,
            "deleted": deleted,
            "category_title": str(arrival),
        }
        return message(fields, **arrival)

    return [
        *_edge_case_payloads(
            '{"merchandise_id":?,"binlog_ts":1,"category_title":?,"soldout":?}'
        ),
        *(make_document(5, n % 7, 0, hours=n * 4) for n in range(42)),
        make_document(6, 2, "1"),
        make_document(6, 1, 0, days=6),
        make_document(7, 1, 1),
        make_document(7, 2, None, days=6),
    ]


def _app_actions() -> list[dict]:
    event_types = itertools.cycle(
        ("cart", "view", "order", "view", "cart", "pay", "order", "pay", "Pay", None)
    )
    crawler_rows = [
        {
            "user_id": 9,
            "site_id": 7,
            "merchandise_id": 5,
            "order_id": n % 5,
            "event_type": next(event_types),
        }
        | {
            "ts": ms(minutes=n // 2 * 30, milliseconds=n // 50),
            "arrived_at": at(minutes=n // 2 * 40),
        }
        for n in range(520)
    ]
    timestamps = (
        None,
        LOWEST,
        -1,
        0,
        ms(days=1) - 1,
        ms(days=1),
        253402300799999,
        253402300800000,
        HIGHEST,
    )
    arrival_hours = itertools.accumulate((0, 29.999, 30, 0, 29, 29, 31))
    referrals = [
        *itertools.pairwise(range(100, 140)),
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 200),
        (204, 204),
        (205, 0),
    ]
    return [
        *crawler_rows,
        *(
            {"user_id": 10, "ts": ts, "event_type": "view", "merchandise_id": 6}
            for ts in timestamps
        ),
        *(
            {
                "user_id": 11,
                "ts": ms(),
                "arrived_at": at(days=1, minutes=3, microseconds=offset),
            }
            for offset in (-1, 0)
        ),
        *(
            {"user_id": 12, "site_id": 12, "arrived_at": at(hours=hours)}
            for hours in arrival_hours
        ),
        *(
            {"user_id": 13, "ts": ms(), "event_type": event_type}
            for event_type in ("pay", "order", "cart", "view")
        ),
        *(
            {"user_id": key, "site_id": key, "merchandise_id": key, "ts": ms()}
            for key in (LOWEST, 2**32 + 7, HIGHEST)
        ),
        *({"user_id": user, "share_user_id": referrer} for user, referrer in referrals),
        *({"user_id": 300 + n, "share_user_id": 120, "ts": ms()} for n in range(60)),
        *(
            {
                "user_id": 14 + n // 9,
                "merchandise_id": 1 + n % 14,
                "event_type": "view",
                "ts": ms(),
            }
            for n in range(50)
        ),
        *({"event_type": text, "column_type": text} for text in EDGE_CASE_STRINGS),
    ]


def _ad_clicks() -> list[dict]:
    now = ms(days=2) // 1000
    tiebreakers = itertools.product(
        (None, -5, 2**31 - 1), (None, LOWEST, 1), (None, 1, 2)
    )
    return [
        *(
            {
                "tid": 1,
                "ts": now + n * 7,
                "offer_id": 1,
                "advertiser_id": 1,
                "payout": n,
                "gid": 1,
            }
            for n in range(150)
        ),
        *({"tid": 1, "ts": now, "arrived_at": at(days=3)} for _ in range(100)),
        *(
            {
                "tid": 2,
                "ts": now,
                "payout": payout,
                "offer_id": offer,
                "advertiser_id": advertiser,
            }
            for payout, offer, advertiser in tiebreakers
        ),
        *({"tid": 1000 + lag, "ts": now - lag} for lag in (-1, 0, 600, 601)),
        *(
            {"tid": tid, "ts": ts}
            for tid in (None, 3)
            for ts in (None, -1, 0, -(2**62))
        ),
        {"tid": 3, "ts": 2**62 - 1, "arrived_at": at(days=7, hours=10)},
    ]


def _ad_conversions() -> list[dict]:
    now = ms(days=2) // 1000
    conversions = [(1, now + n * 170) for n in range(12)] + [
        (tid, now) for tid in (2, 999, 1000, 1600, 1601, None)
    ]
    conversions += [(3, ts) for ts in (None, -1, 5, -(2**62) + 1)]
    return [
        *(
            {"conversion_id": n, "tid": tid, "ts": ts}
            for n, (tid, ts) in enumerate(conversions)
        ),
        *(
            {"conversion_id": 99, "tid": tid, "ts": ts}
            for tid in (None, 2, 1000)
            for ts in (None, now + 1, now + 1)
        ),
    ]


def _site_zones() -> list[dict]:
    rows = (
        (-3, None, "none", 1),
        (-2, 7, None, None),
        (-1, 7, "Elm", 2),
        (0, 7, "Elm", 2),
        (999, 2**32 + 7, "", 3),
    )
    return [
        dict(zip(("mapping_id", "site_id", "site_name", "zone_id"), row, strict=True))
        for row in rows
    ]


def _route_rules() -> list[dict]:
    rules = (
        ("a/b=c", True, 1),
        ("a/b=c", False, 2),
        ("", True, 2),
        ("T", True, 3),
        ("t", False, 3),
        ("t", True, 3),
    )
    return [
        {
            "rule_id": 100 + n,
            "event_key": "odd",
            "topic": topic,
            "enabled": enabled,
            "published_at": at(days=day),
        }
        for n, (topic, enabled, day) in enumerate(rules)
    ]


def _schema_versions() -> list[dict]:
    field_types = (
        ("qty", "integer"),
        ("qty", "text"),
        (None, "text"),
        ("pay", "json"),
        ("twice", "number"),
        ("uid", None),
    )
    fields = [{"name": name, "type": data_type} for name, data_type in field_types]
    return [
        {
            "schema_id": 99,
            "topic": "event_feed",
            "version": 99,
            "members": fields,
            "valid_from": at(days=1),
        }
    ]


def _students() -> list[dict]:
    return [{"student_id": n, "age": age} for n, age in enumerate((19, 19, 20, None))]


def _exam_results() -> list[dict]:
    scores = ((None, 1.0), (60.0, 1.0), (61.0, 70.0), (61.0, 70.0), (99.0, None))
    exams = [
        {"student_id": n, "score1": score1, "score2": score2}
        for n in (None, 1, 2, 3, 4)
        for score1, score2 in scores
    ]
    return [*exams, {"student_id": 0, "score1": 90.0}]


_ROW_BUILDERS = {
    "access_log": _access_log,
    "action_feed": _action_feed,
    "app_actions": _app_actions,
    "event_feed": _event_feed,
    "binlog_feed": _binlog_feed,
    "product_docs": _product_docs,
    "ad_clicks": _ad_clicks,
    "ad_conversions": _ad_conversions,
    "schema_versions": _schema_versions,
    "students": _students,
    "exam_results": _exam_results,
    "site_zones": _site_zones,
    "route_rules": _route_rules,
}
