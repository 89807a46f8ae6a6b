"""Edge-case rows for the raw tables. All names, contact details, card numbers and corrupted text are synthetic."""

import json
from datetime import UTC, datetime

NAN, INF = float("nan"), float("inf")
HEADER = "id,name,company_id,amount,status,created_at,paid_at"
ABSENT = object()


def payment(
    id,
    name,
    amount,
    created_at,
    status="paid",
    paid_at=None,
    company_id="c1",
    landed_at="2024-03-02",
):
    return locals()


PAYMENTS = [
    payment("t1", "Alfa", 10.0, "2024-03-01", paid_at="2024-03-02"),
    payment("t1", "Alfa", 10.0, "2024-03-01", paid_at="2024-03-02"),
    payment(
        "t1", "Alfa", 10.0, "2024-03-01", paid_at="2024-03-02", landed_at="2024-07-05"
    ),
    payment("t1", "Alfa", 10.0, "2024-03-01", "refunded", landed_at="2024-06-29"),
    payment(
        "t2", "Alfa", None, "2024-3-1", "0xFFFF", landed_at="2024-06-29 23:59:59.999999"
    ),
    payment(
        "t2", "Alfa", NAN, "2024-3-1", "0xFFFF", landed_at="2024-06-29 23:59:59.999999"
    ),
    payment(
        None, "Alfa", 20.0, "2024-03-01", " ", "2024-02-27", landed_at="2024-06-30"
    ),
    payment(None, "Alfa", NAN, "2024-03-08", "  "),
    payment(None, "Alfa", NAN, "2024-03-08", "  "),
    payment("t3", "Alfa", 1e9, "2024-03-07", "PAID", "2024-03-10"),
    payment("t4", "Alfa", 5.0, "20240301", "0xffff", "10/03/2024"),
    payment(
        "t5",
        "Alfa",
        0.123456789012345,
        "2024-03-10T02:30:00",
        "",
        "2024-03-10 02:30:00",
    ),
    payment("t6", None, 7.0, "2024-03-01", None, "2024-03-01"),
    payment("t7", "alfa", -3.0, "2024-02-29", paid_at="never"),
    payment("t8", "Alfa ", 4.0, "2024-02-30"),
    payment("", "", 4.0, " 2024-03-01", company_id=""),
    payment("t9", 'Café "Ñ"', 0.1, "2024-03-01\n", company_id="c2"),
    payment("t10", "Cafe\u0301", INF, "1582-10-10", company_id="c2"),
    payment("t10", "Cafe\u0301", -INF, "1582-10-10", company_id="c2"),
    payment("t11", "\U0001f6b2", 0.1, "9999-12-31", company_id=None),
    payment(
        "t12",
        "\uff5a",
        0.1,
        "2024-12-1",
        paid_at="2024-03-01 24:00:00",
        company_id=None,
    ),
    payment("t14", "Alfa", 1.0, "0000-01-01", paid_at="0001-01-01"),
    payment("t13", None, None, "+2024-03-01", company_id="nameless"),
    payment(None, None, None, None, None, company_id=None),
    *(
        payment(
            f"e{n}",
            "Even",
            0.1,
            "2024-04-01",
            paid_at=f"2024-04-{n + 1}",
            company_id="c3",
        )
        for n in range(10)
    ),
]

_PAYMENT_FILE = "\n".join(
    [
        HEADER,
        "t1,Alfa,c1,10.00,paid,2024-03-01,2024-03-02",
        "t2,Alfa,c1,,0xFFFF,2024-03-01,",
        ",Alfa,c1,20.00, ,2024-03-01,",
        "t4,Alfa,c1,5.00,0xffff,20240301,",
        "t5,,c1,7.00,paid,2024-03-01,2024-03-01",
        "",
        't6,"Beta, ""B"" & Co",c2,"1.5e0",NA,2024-3-2,never',
        '"NA","Beta, ""B"" & Co",c2,.75,"",2024-03-02',
        "t7,Gamma",
        " ",
        "#t8, NA ,c3,+4.,paid,2024-03-02,#N/A N/A",
        "t9,Gamma,c3,1,paid,2024-03-02,,",
        "t10,Gamma,c3, 1,paid,2024-03-02,",
        "t11,Gamma,c3,Infinity,paid,2024-03-02,",
        "t12,Gamma,c3,1d,paid,2024-03-02,",
        "t12,Gamma,c3,1d,paid,2024-03-02,",
        HEADER,
    ]
)

LANDED_FILES = {
    "data/2024-03/a.csv": _PAYMENT_FILE,
    "data/2024-03/a again+1%.csv": _PAYMENT_FILE,
    "data/2024-03/windows.csv": f"\ufeff{HEADER}\r\nw1,Ñandú,c4,2,paid,2024-03-03,\r\n\r\n",
    "data/2024-03/header only.csv": HEADER,
    "data/2024-03/upper.csv": f"{HEADER.upper()}\nu1,Alfa,c1,1,paid,2024-03-01,\n",
    "data/2024-03/late header.csv": f"\n{HEADER}\nlone\n",
    "data/2024-03/empty.csv": "",
    "data/2024-03/_DONE": "",
    "data/notes.txt": "no payments here",
    "top.csv": "n\n1\n2\n3\n4\n",
    "exports/x/1.csv": (
        'n,"a,b",flag,big,none,NA\n007,1,TRUE,9223372036854775807,,x\n-2,2,false,1,NA,y\n1,2,3,4,5,6,7\n'
    ),
    "exports/x/2.csv": "flag,big,n,n\ntrue,9223372036854775808,1,a\n,1\n",
    "exports/x/3.csv": "flag,big\n",
    "exports/x/4.csv": "big,n,flag\n1.5,1e3,2024-03-01\n",
    "records/good.json": json.dumps(
        [
            {
                "id": "j1",
                "name": 'Ñ "q"',
                "amount": 1.25,
                "created_at": "2024-03-10T02:30:00.123",
                "extra": [1],
            },
            {
                "id": None,
                "amount": 3,
                "created_at": "2024-03-01T10:00:00",
                "paid_at": "2024-03-01T00:00:00.000",
            },
            {"amount": 1e-7, "created_at": "2024-03-01"},
            {},
        ]
    ),
    "records/undated.json": '[{"id": "j2"}]\n',
    "records/cut.json": '[{"id": "j3"}, {"id": "j',
    "records/trailing.json": '[{"id": "j4"}] and more',
    "records/mixed.json": '[{"id": "j5"}, null]',
    "records/object.json": '{"id": "j6"}',
    "records/none.json": "[]",
}


def epoch_seconds(iso_timestamp: str) -> int:
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


def station(station_id="7", at="2024-02-29 22:00:00", bikes=4, docks=10, **overrides):
    record = {
        "station_id": station_id,
        "num_bikes_available": bikes,
        "num_bikes_disabled": 1,
        "num_docks_available": docks,
        "num_docks_disabled": 2,
        "is_renting": 1,
        "is_returning": 0,
        "last_reported": epoch_seconds(at),
    }
    return {
        key: value for key, value in (record | overrides).items() if value is not ABSENT
    }


def make_snapshot(*stations) -> str:
    return json.dumps({"ttl": 10, "data": {"stations": stations}})


def make_responses(*responses) -> list[dict]:
    """Build feed response rows from (poll time, HTTP status, body) tuples."""
    return [
        {
            "response_id": n,
            "url": "https://feed.example/a",
            "polled_at": polled_at,
            "http_status": status,
            "body": body,
        }
        for n, (polled_at, status, body) in enumerate(responses)
    ]


_FLAGS = (
    ABSENT,
    None,
    False,
    0,
    0.0,
    "",
    [],
    {},
    True,
    2,
    0.5,
    "0",
    "false",
    [0],
    {"a": 0},
)
_COUNTS = (
    ABSENT,
    None,
    "12",
    "007",
    "-1",
    "1.5",
    "",
    " 1",
    "A1",
    True,
    [1],
    -1,
    -2.9,
    12.9,
    1e3,
    1e-9,
    10**18,
    1e30,
)
_TIMES = (
    ABSENT,
    None,
    "1709244000",
    True,
    0,
    -1,
    1709244000.9,
    1709244000000,
    1e300,
    -62135596800,
    -62135596801,
)
_BODIES_WITHOUT_STATIONS = (
    "",
    None,
    "null",
    "[]",
    '{"data":{"stations":{}}}',
    '{"data":"x"}',
    '{"data":{"stations":""}}',
)

STATION_RESPONSES = make_responses(
    (
        "2024-02-29 22:00:00",
        200,
        make_snapshot(station(), station(), station(bikes=5), None, "offline", [], {}),
    ),
    (
        "2024-02-29 22:10:00",
        200,
        make_snapshot(
            *(station(100 + n, is_renting=flag) for n, flag in enumerate(_FLAGS))
        ),
    ),
    (
        "2024-02-29 22:20:00",
        200,
        make_snapshot(
            *(station(200 + n, bikes=count) for n, count in enumerate(_COUNTS))
        ),
    ),
    (
        "2024-02-29 22:21:00",
        200,
        make_snapshot(
            *(station(300 + n, num_docks_disabled=c) for n, c in enumerate(_COUNTS))
        ),
    ),
    (
        "2024-02-29 22:30:00",
        200,
        make_snapshot(
            *(station(400 + n, last_reported=time) for n, time in enumerate(_TIMES))
        ),
    ),
    (
        "2024-02-29 22:40:00",
        302,
        make_snapshot(
            station("T12", docks=ABSENT), station(10**18 - 1, **{"a.b": {"c": 1}})
        ),
    ),
    (
        "2024-02-29 22:50:00",
        200,
        make_snapshot(station(500, last_reported=INF)).replace("Infinity", "1e400"),
    ),
    ("2024-03-01 00:00:00", None, None),
    (
        "2024-03-01 00:00:00",
        200,
        make_snapshot(station(), station(at="2024-02-29 23:30:00", bikes=0)),
    ),
    (
        "2024-03-01 00:00:01",
        200,
        make_snapshot(station(), station(8, "2024-03-01 00:00:02")),
    ),
    ("2024-03-01 00:00:01", 500, "never asked for"),
    (
        "2024-03-01 03:30:00",
        200,
        make_snapshot(station(at="2024-03-01 03:30:00", bikes=-1)),
    ),
    (
        "2024-03-01 07:45:00",
        200,
        make_snapshot(station(at="2024-03-01 07:30:01", docks=0)),
    ),
    ("2024-03-01 08:00:00", 200, make_snapshot(station(9, "2024-03-01 08:00:00"))),
    ("2024-03-01 13:00:00", 200, make_snapshot(station(9, "2024-03-01 13:00:00"))),
    ("2024-03-01 13:30:00", 200, make_snapshot(station(9, "2024-03-01 11:45:00"))),
    (
        "2024-03-02 06:00:00",
        200,
        make_snapshot(
            *(station(at=f"2024-03-02 {t}", docks=0) for t in ("05:59:59", "06:00:00"))
        ),
    ),
    ("2024-03-03 01:00:00", 503, make_snapshot(station())),
    ("2024-03-03 01:00:00", 200, make_snapshot(station())[:-5]),
    ("2024-03-03 01:00:00", 200, make_snapshot()),
    ("2024-03-03 02:00:00", 200, make_snapshot(station()) + " trailing"),
    ("2024-03-03 02:10:00", 200, '{"data": {"stations": [NaN]}}'),
    *(
        (f"2024-03-03 03:0{n}:00", 200, body)
        for n, body in enumerate(_BODIES_WITHOUT_STATIONS)
    ),
    ("2024-03-03 23:00:00", 200, make_snapshot(station(9, "2024-03-03 23:00:00"))),
    ("2024-03-04 01:00:00", 200, make_snapshot(station(9, "2024-03-04 01:00:00"))),
    (
        "2024-03-10 02:45:00",
        200,
        make_snapshot(station(at="2024-03-10 02:30:00", is_renting=False)),
    ),
)


def make_crm_event(
    event_id, crm_id, updated_at="2024-01-01", received_at="2024-01-02", **fields
):
    return {
        "event_id": event_id,
        "crm_id": crm_id,
        "updated_at": updated_at,
        "received_at": received_at,
        **fields,
    }


_ANA = {
    "full_name": "Ana  RUÍZ",
    "email": " Ana@Mail.example ",
    "address": "Av. Uno, 1",
    "social_id": "12-345",
}
_LATE = "2024-06-15"

CRM_EVENTS = [
    make_crm_event(
        1, "A", segment="basic", city="Norte", birth_date="01/02/1990", **_ANA
    ),
    make_crm_event(
        1, "A", segment="basic", city="Norte", birth_date="01/02/1990", **_ANA
    ),
    make_crm_event(2, "A", "2024-02-01", segment="premium", city="Norte", **_ANA),
    make_crm_event(3, "A", "2024-02-01", segment="basic", city="Norte", **_ANA),
    make_crm_event(4, "A", "2024-03-10 02:30:00.000001", is_deleted=True),
    make_crm_event(
        5,
        "A",
        "2024-04-01",
        segment="watchlist",
        birth_date="1990-2-30",
        phone="1234",
        **_ANA,
    ),
    make_crm_event(6, "A", None, _LATE, segment="stale"),
    make_crm_event(
        7, "B", None, birth_date="19900201", email="  ", notes='said "hola"\n'
    ),
    make_crm_event(8, "C", email="bridge@mail.example", phone="555 000 1111"),
    make_crm_event(9, "C", "2024-06-10", _LATE, is_deleted=True),
    make_crm_event(
        10, "D", "2024-06-10", _LATE, email="twenty@mail.example", city="Sur"
    ),
    make_crm_event(11, "E", phone="0000000000"),
    make_crm_event(
        12,
        "E",
        "2024-06-10",
        _LATE,
        phone="+52 (555) 000-2222",
        email="ana@mail.example",
        city="Este",
    ),
    make_crm_event(13, "F", "2024-05-01", is_deleted=True),
    make_crm_event(14, "F", "2024-04-01", _LATE, email="ana@mail.example"),
    make_crm_event(
        15,
        "G:1",
        segment="watchlist",
        email="a@b@c",
        full_name="Zoë Ruiz",
        address="AV UNO 1",
    ),
    make_crm_event(
        16, "G:1", "2024-01-01 00:10:00", full_name="Zoë Ruiz", address="AV UNO 1"
    ),
    make_crm_event(
        17,
        "G:1",
        "2024-01-01 00:20:00",
        segment="watchlist",
        full_name="Zoë Ruiz",
        address="AV UNO 1",
    ),
]

F2_CUSTOMERS = [
    {"customer_id": 1},
    {
        "customer_id": 2,
        "first_name": "Ruiz",
        "last_name": "ana",
        "address": "av uno 1",
        "card_number": "00-11 22",
    },
    {
        "customer_id": 3,
        "first_name": "Zoe Ruiz",
        "address": "av uno 1",
        "email": "@example",
        "card_number": "1234",
    },
    {
        "customer_id": 4,
        "last_name": "Anna Ruis",
        "address": "av uno 1",
        "email": "bridge@mail.example",
    },
    {
        "customer_id": 5,
        "email": "ana@mail.example",
        "is_deleted": True,
        "card_number": "none",
    },
    *({"customer_id": 100 + n, "email": "twenty@mail.example"} for n in range(20)),
    *({"customer_id": 200 + n, "phone": "000-000-0000"} for n in range(20)),
    *(
        {
            "customer_id": 995 + n,
            "email": f"{n // 2}@chain.example",
            "phone": f"{7 + (n + 1) // 2:010}",
        }
        for n in range(12)
    ),
]


def account(account_code, holder=None, email="", phone="", address="", **fields):
    contact = {"email": email, "phone": phone, "address": address}
    return {
        "account_code": account_code,
        "holder": holder,
        "contact": contact,
        **fields,
    }


F3_ACCOUNTS = [
    {"account_code": "guest"},
    account("a", "Ruiz, Ana", "ANA@mail.example", bank_account="001122"),
    account("b", "- -", phone="5550001111", bank_account="12345"),
    account("c", phone="01 555 000 2222"),
    account("gone", deleted_at="2024-01-01"),
]

F2_PRODUCTS = [
    {"product_id": 9, "product_name": "Café  Molido", "category": "COCINA"},
    {"product_id": 10, "product_name": "cafe-molido", "category": "Cocina"},
    {"product_id": 11, "product_name": "Molido Café", "category": "Cocina"},
    {"product_id": 12, "product_name": " ", "category": "Hogar"},
    {"product_id": 13, "category": "Hogar"},
    {"product_id": 14, "product_name": "Vela"},
]

F3_CATALOG = [
    {"sku": "S1", "title": "CAFÉ MOLIDO", "category_path": ["Todo", "cocina"]},
    {"sku": "S2", "title": "Vela", "category_path": []},
    {"sku": "S3", "title": "Vela", "category_path": ["Hogar", None]},
    {"sku": "9", "title": "Vela"},
    *(
        {"sku": f"T{n}", "title": typo}
        for n, typo in enumerate(("Velas", "ela", "Vëla", "Vella", "Vlea", "V"))
    ),
    {"sku": "S4", "title": "Café Molida", "category_path": ["Hogar"]},
]


def sale(
    txn_id,
    customer_id=2,
    product_id=9,
    sold_at="2024-03-10 02:30:00",
    status="P",
    **fields,
):
    values = {
        "quantity": 1,
        "amount": "10.00",
        "discount": "1.50",
        "channel": "WEB",
        "status": status,
        **fields,
    }
    return {
        "txn_id": txn_id,
        "customer_id": customer_id,
        "product_id": product_id,
        "sold_at": sold_at,
        **values,
    }


def change(lsn, op, row, at="2024-04-15", received_at=None):
    return {
        "lsn": lsn,
        "op": op,
        "committed_at": at,
        "received_at": received_at or at,
        **row,
    }


F2_TRANSACTIONS = [
    sale(1),
    sale(2, sold_at="2024-03-01", status=" p ", discount=None, channel=" Store "),
    sale(3, sold_at="2024-04-01", channel="  "),
    sale(4, None, None, None, quantity=None, amount=None),
    sale(5, 5, 999, status="v"),
    sale(6, 999, 12, status="X"),
    sale(7, sold_at="2024-01-05"),
    sale(8, sold_at="2024-01-06"),
    sale(9, sold_at="2024-03-20", status=None),
    sale(10, sold_at="2024-03-20"),
    sale(11, 3, 14, status="V"),
    *(
        sale(100 * customer_id + product_id, customer_id, product_id)
        for customer_id in (1, 3, 4)
        for product_id in range(8 + customer_id, 17)
    ),
]

F2_CHANGES = [
    change(5, "u", sale(1)),
    change(5, "u", sale(1)),
    change(8, "u", sale(1, discount=None, channel="APP"), "2024-05-01"),
    change(20_000, "d", {"txn_id": 7}, "2024-05-20", "2024-06-29"),
    change(9, "u", sale(7, quantity=5), received_at="2024-07-02"),
    change(30_000, "u", sale(8, sold_at="2024-02-06"), "2024-06-29"),
    change(11, "d", sale(9)),
    change(40_000, "d", {"txn_id": 9}),
    change(90_000, "c", sale(9, sold_at="2024-07-01"), "2024-07-01"),
    change(12, "u", sale(50, sold_at=None)),
    change(13, "d", {"txn_id": 51}),
    change(14, "r", {"txn_id": 52}, "2024-06-30"),
]


def order(lsn, op="c", **fields) -> str:
    row = {
        "account": "a",
        "sku": "S1",
        "sold": "2024-03-10 02:30:00",
        "units": 2,
        "unit_cents": 199,
        "via": "Web",
    }
    return json.dumps(
        {"op": op, "lsn": lsn, "after": row | {"state": "settled"} | fields}
    )


def make_f3_message(log_offset, order_ref, payload, shard=0, received_at="2024-03-11"):
    return locals()


F3_MESSAGES = [
    make_f3_message(1, "o1", order(1)),
    make_f3_message(
        2,
        "o1",
        order(
            3, "u", sold="2024-03-09T20:30:00-06:00", discount_cents=500, extra={"x": 1}
        ),
    ),
    make_f3_message(
        2,
        "o1",
        order(
            3, "u", sold="2024-03-09T20:30:00-06:00", discount_cents=500, extra={"x": 1}
        ),
    ),
    make_f3_message(5, "o1", order(2, "u", units=9), received_at="2024-07-01"),
    make_f3_message(6, "o2", order(4, sold="10/03/2024 02:30:00", state=" OPEN ")),
    make_f3_message(
        0,
        "o2",
        order(4, sold="2024-04-02T00:00:00Z", via=""),
        shard=1,
        received_at="2024-06-29",
    ),
    make_f3_message(7, "o3", order(5, sold="2024-01-09 00:00:00")),
    make_f3_message(16_383, "o3", '{"op": "d", "lsn": 6}', received_at="2024-06-29"),
    make_f3_message(16_384, "o3", None),
    make_f3_message(
        16_386,
        "o4",
        order(
            7, units=2**40, unit_cents=2**62, account="gone", sku="9", sold="2024-03-10"
        ),
    ),
    make_f3_message(
        99_000,
        "O4",
        order(
            8,
            units=1,
            unit_cents=10**18 - 1,
            account="guest",
            sold="2024-03-10T02:30:00",
        ),
    ),
    make_f3_message(99_001, "o5", '{"op": "u", "lsn": -9, "after": {}}'),
    make_f3_message(
        99_002,
        "o6",
        order(
            10, account="2", sku="none", state="Cancelled", sold="10/03/2024 02:30:00"
        ),
    ),
    make_f3_message(1, "x", order(11)[:30], shard=2),
    make_f3_message(1, "x", order(11)[:30], shard=2),
    *(
        make_f3_message(2 + n, "x", payload, shard=2)
        for n, payload in enumerate(
            (
                "",
                "null",
                f"[{order(12)}]",
                order(13) + "}",
                order(14).replace('"', "'"),
                order(15, "C"),
                order(None),
                '{"lsn": 16}',
                '{"op": "c", "lsn": 17, "after": null}',
                '{"op": "u", "lsn": 18, "after": [1]}',
            )
        )
    ),
    make_f3_message(-5, None, order(19), shard=2),
]

MATCH_REVIEWS = [
    {
        "review_id": 1,
        "queued_at": "2024-01-01",
        "crm_id": "A",
        "customer_id": 5,
        "is_match": True,
    },
    {
        "review_id": 2,
        "queued_at": "2024-01-01",
        "crm_id": "A",
        "customer_id": 3,
        "is_match": False,
    },
    {
        "review_id": 3,
        "queued_at": "2024-05-15",
        "crm_id": "A",
        "customer_id": 5,
        "is_match": True,
    },
    {"review_id": 4, "queued_at": "2024-01-01", "crm_id": "nobody", "customer_id": -1},
]

TABLES = {
    "payments_raw": PAYMENTS,
    "landing_objects": [
        {"object_key": key, "landed_at": f"2024-03-01 {n // 2:02}:00:00", "body": body}
        for n, (key, body) in enumerate(LANDED_FILES.items())
    ],
    "station_responses": STATION_RESPONSES,
    "crm_events": CRM_EVENTS,
    "f2_customers": F2_CUSTOMERS,
    "f2_products": F2_PRODUCTS,
    "f2_transactions": F2_TRANSACTIONS,
    "f2_changes": F2_CHANGES,
    "f3_accounts": F3_ACCOUNTS,
    "f3_catalog": F3_CATALOG,
    "f3_messages": F3_MESSAGES,
    "match_reviews": MATCH_REVIEWS,
}
