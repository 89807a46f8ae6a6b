"""Check queries against hand-calculated results on small synthetic tables, independently of any reference SQL."""

import pytest
from pyspark.sql.functions import coalesce, concat_ws, expr, lit

from lakewright.queries import get_all_queries
from tests.odd_rows import (
    ABSENT,
    account,
    change,
    make_crm_event,
    make_f3_message,
    order,
    payment,
    make_responses,
    sale,
    make_snapshot,
    station,
)
from tests.support import to_sorted_tuples, write_tables

PAYMENTS = {
    "payments_raw": [
        payment("a", "X", 10.0, "2024-03-01", paid_at="2024-03-03"),
        payment("a", "X", 10.0, "2024-03-01", "voided"),
        payment("b", "X", 10.0, "2024-3-7", paid_at="2024-03-06"),
        payment(None, "X", 10.0, "2024-03-08", paid_at="2024-03-08"),
        payment("c", "X", 60.0, "2024-04-01"),
        payment("d", "y", float("nan"), "2024-02-30", company_id="c2"),
        payment("e", "Y", 1.0, None, None, company_id="c2"),
        payment("f", None, 1.0, "2024-03-01", company_id="c2"),
    ]
}
_REPORTS_SNAPSHOT = make_snapshot(
    station(1, "2024-03-01 22:00:00", bikes=6),
    station(1, "2024-03-02 02:00:00", bikes=0),
    station(1, "2024-03-02 06:00:01", bikes=0, is_renting=0),
)
STATIONS = {
    "station_responses": make_responses(
        ("2024-03-02 07:00:00", 200, _REPORTS_SNAPSHOT),
        ("2024-03-02 08:00:00", 503, _REPORTS_SNAPSHOT),
        ("2024-03-02 09:00:00", 200, _REPORTS_SNAPSHOT + '],"x":[1'),
        (
            "2024-03-02 10:00:00",
            200,
            make_snapshot(station(2, bikes=None), station(2, docks=ABSENT), 7),
        ),
        ("2024-03-03 00:00:00", 200, "{}"),
    )
}
MAX_YEAR_TABLES = {
    "station_responses": make_responses(
        ("2024-03-02", 200, make_snapshot(station(1, "9999-12-31 22:30:00")))
    )
}
LANDING = {
    "landing_objects": [
        {"object_key": key, "landed_at": f"2024-03-0{day}", "body": body}
        for key, day, body in [
            ("z/b", 1, "ñ"),
            ("z/a", 2, "ñ"),
            ("_c", 1, "ñ"),
            ("z/y/d", 1, ""),
            ("e", 2, ""),
        ]
    ]
}
SALES = {
    "crm_events": [
        make_crm_event(
            1,
            "A",
            "2024-01-01",
            "2024-01-01 00:01:00",
            segment="basic",
            email="ana@mail.example",
        ),
        make_crm_event(
            2, "A", "2024-03-10 02:30:00", "2024-03-10 02:30:10", segment="lost tie"
        ),
        make_crm_event(
            3,
            "A",
            "2024-03-10 02:30:00",
            "2024-03-10 02:30:30",
            segment="plus",
            email="ana@mail.example",
        )
        | {"birth_date": "02/07/1984", "gender": "f", "city": "Norte"},
    ],
    "f2_customers": [
        {"customer_id": 2, "email": " ANA@mail.example"},
        {"customer_id": 3, "is_deleted": True},
    ],
    "f3_accounts": [account("a", "Ruiz, Ana", "ana@mail.example"), account("b")],
    "f2_products": [
        {"product_id": 9, "product_name": "Café  Molido", "category": "COCINA"},
        {"product_id": 10},
    ],
    "f3_catalog": [
        {"sku": "S1", "title": "cafe-molido", "category_path": ["Casa", "Cocina"]},
        {"sku": "S2"},
    ],
    "f2_transactions": [
        sale(1, sold_at="2024-03-10 02:29:59"),
        sale(2, 3, 99, status="n"),
        sale(3),
    ],
    "f2_changes": [
        change(
            5, "u", sale(2, 3, 99, "2024-04-01", " p ", discount=None), "2024-05-01"
        ),
        change(6, "d", {"txn_id": 3}, "2024-04-30 23:59:59"),
        change(7, "d", {"txn_id": 3}, "2024-05-02"),
    ],
    "f3_messages": [
        make_f3_message(1, "o1", order(1)),
        make_f3_message(4, "o1", '{"op":"d","lsn":9}],"x":[1', 0, "2024-03-12"),
    ],
}


def neighbours(n_customers: int) -> dict:
    """Build customers that share an email and an address. Only the first two have similar names."""
    names = ["ana", "anna", *(letter * 8 for letter in "bcdefghijklmnopqrst")][
        :n_customers
    ]
    shared_contact = {"email": "shop@mail.example", "address": "Av. Uno"}
    return {
        "f2_customers": [
            {"customer_id": 10 + n, "first_name": name, **shared_contact}
            for n, name in enumerate(names)
        ]
    }


# Each case is (query name, input tables, columns to compare, expected rows), with "-" for null.
CASES = [
    (
        "payments_deduplicate",
        PAYMENTS,
        "id status n_copies",
        "a paid 2; b paid 1; - paid 1; c paid 1; d paid 1; e - 1; f paid 1",
    ),
    (
        "payments_text_profile",
        PAYMENTS,
        "column_name n_filled n_unique top_value top_count",
        "id 7 6 a 2; name 7 3 X 5; company_id 8 2 c1 5; status 7 2 paid 6; created_at 7 5 2024-03-01 3;"
        "paid_at 3 3 2024-03-03 1",
    ),
    (
        "payments_stage_profile",
        PAYMENTS,
        "stage ordinal n_filled",
        "raw 0 7; raw 1 7; raw 2 8; raw 3 7; raw 4 7; raw 5 7; raw 6 3; clean 0 7; clean 1 7; clean 2 8; clean 3 8;"
        "clean 4 8; clean 5 6; clean 6 3; summary 0 4; summary 1 4; summary 2 4; summary 3 4; summary 4 4",
    ),
    ("payments_amount_outliers", PAYMENTS, "id amount q1 q3", "c 60.0 10.0 10.0"),
    (
        "payments_monthly_rollup",
        PAYMENTS,
        "grain month_start total_amount paid_amount conteo_transacciones promedio",
        "merchant_month 2024-03-01 40.0 30.0 3 10.0; merchant_month 2024-04-01 60.0 60.0 1 60.0;"
        "month 2024-03-01 40.0 30.0 3 10.0; month 2024-04-01 60.0 60.0 1 60.0;"
        "merchant - 100.0 90.0 4 20.0; total - 100.0 90.0 4 20.0",
    ),
    (
        "payments_settlement_lag",
        PAYMENTS,
        "name n_unpaid n_backdated n_settled mean_days p90_days",
        "X 2 1 2 1.0 2",
    ),
    (
        "merchant_name_repair",
        PAYMENTS,
        "name canonical_name needs_repair",
        "X X false; y Y true; Y Y false; - Y true",
    ),
    (
        "merchant_rolling_totals",
        PAYMENTS,
        "created_on amount_7d count_7d amount_to_date",
        "2024-03-01 20.0 2 20.0; 2024-03-07 30.0 3 30.0; 2024-03-08 20.0 1 40.0; 2024-04-01 60.0 1 100.0",
    ),
    (
        "landing_inventory",
        LANDING,
        "object_key size_bytes copy_of",
        "z/b 2 _c; z/a 2 _c; _c 2 -; z/y/d 0 -; e 0 -",
    ),
    (
        "station_feed_audit",
        STATIONS,
        "envelope n_records n_kept n_dropped n_rejected",
        "ok 3 3 0 0; failed 0 0 0 0; bad_json 0 0 0 0; ok 3 0 2 1; no_stations 0 0 0 0",
    ),
    (
        "station_feed_health",
        STATIONS,
        "polled_on n_requests n_failed n_unusable n_records n_faulty live_share",
        f"2024-03-02 4 1 1 6 3 {1 / 6}; 2024-03-03 1 0 1 0 0 -",
    ),
    (
        "station_feed_field_census",
        STATIONS,
        "json_type n_records rate",
        "number 5 1.0;" * 6 + "number 4 0.8; number 4 0.8; null 1 0.2",
    ),
    (
        "station_daily_service",
        STATIONS,
        "service_date seconds_observed seconds_closed seconds_empty mean_bikes",
        "2024-03-01 7200 0 0 6.0; 2024-03-02 21600 0 14400 2.0",
    ),
    (
        "station_outage_episodes",
        STATIONS,
        "outage_kind duration_seconds n_reports",
        "empty 14401 1; closed - 1",
    ),
    (
        "station_bike_flows",
        STATIONS,
        "fecha_reporte n_steps bikes_taken bikes_returned",
        "2024-03-02 1 6 0",
    ),
    (
        "station_network_hourly",
        STATIONS,
        "hour(as_of) bikes_available n_renting",
        "22 6 1; 23 6 1; 0 6 1; 1 6 1; 2 0 1; 3 0 1; 4 0 1; 5 0 1; 7 0 0; 8 0 0; 9 0 0; 10 0 0",
    ),
    (
        "station_network_hourly",
        MAX_YEAR_TABLES,
        "year(as_of) hour(as_of)",
        "9999 23; 10000 0; 10000 1; 10000 2",
    ),
    (
        "f2_change_audit",
        SALES,
        "lsn previous_lsn effect changed_columns",
        "5 - update [sold_at, discount, status]; 6 - delete []; 7 6 no_change []",
    ),
    (
        "f2_month_end_restatement",
        SALES,
        "month(as_of) month(month_start) n_transactions net_amount",
        "5 3 2 17.00; 6 3 1 8.50; 6 4 1 10.00; 7 3 1 8.50; 7 4 1 10.00",
    ),
    (
        "f3_offset_gaps",
        SALES,
        "gap_start gap_end n_missing day(received_before) day(received_after)",
        "2 3 2 11 12",
    ),
    ("f3_cdc_current", SALES, "order_ref units", "o1 2"),
    ("f3_dead_letters", SALES, "log_offset reason", "4 bad_json"),
    (
        "change_delivery_lag",
        SALES,
        "source week_start n_timed median_seconds max_seconds",
        "f1 2024-01-01 1 60.0 60.0; f1 2024-03-04 2 20.0 30.0; f2 2024-04-29 3 0.0 0.0",
    ),
    (
        "crm_segment_history",
        SALES,
        "month(valid_from) month(valid_to) segment",
        "1 3 basic; 3 - plus",
    ),
    (
        "customer_golden_record",
        SALES,
        "record_keys n_sources name_key segment",
        "[f1:A, f2:2, f3:a] 3 ana ruiz plus; [f3:b] 1 - -",
    ),
    (
        "customer_golden_record",
        neighbours(20),
        "size(record_keys) email_key",
        "20 shop@mail.example",
    ),
    (
        "customer_golden_record",
        neighbours(21),
        "size(record_keys) email_key",
        ";".join(["1 -"] * 21),
    ),
    (
        "customer_fuzzy_candidates",
        neighbours(20),
        "left_key right_key name_distance",
        "f2:10 f2:11 1",
    ),
    ("customer_fuzzy_candidates", neighbours(21), "left_key", ""),
    (
        "product_unify",
        SALES,
        "source_id product_unified_id n_listings",
        "9 f2:9 2; S1 f2:9 2; 10 f2:10 1; S2 f3:S2 1",
    ),
    (
        "transactions_conform",
        SALES,
        "source_txn_id net_amount channel status",
        "1 8.50 web paid; 2 10.00 web paid; o1 3.98 web paid",
    ),
    (
        "transactions_orphan_keys",
        SALES,
        "source_id problem net_amount",
        "3 deleted 10.00; 99 unknown 10.00",
    ),
    (
        "gold_revenue_cube",
        SALES,
        "rolled_up n_products net_amount",
        "".join(f"{level} 1 12.48; {level} 0 10.00;" for level in range(6))
        + "6 1 22.48; 7 1 22.48",
    ),
    (
        "revenue_by_segment_at_sale",
        SALES,
        "month(month_start) segment n_customers net_amount",
        "3 basic 1 8.50; 3 plus 1 3.98; 4 - 0 10.00",
    ),
    (
        "sales_by_demographics",
        SALES,
        "age_band gender city n_customers n_buyers n_transactions net_amount",
        "30 f Norte 1 1 2 12.48; - - - 1 0 1 10.00",
    ),
]


@pytest.mark.parametrize(
    ("name", "tables", "columns", "rows"), CASES, ids=[case[0] for case in CASES]
)
def test_query_matches_hand_calculated_result(
    spark, tmp_path, name, tables, columns, rows
):
    result = get_all_queries()[name](spark, write_tables(tmp_path, **tables))
    formatted_row = concat_ws(
        " ",
        *(
            coalesce(expr(column).cast("string"), lit("-"))
            for column in columns.split()
        ),
    )
    assert to_sorted_tuples(result.select(formatted_row)) == sorted(
        (row.strip(),) for row in rows.split(";") if row
    )
