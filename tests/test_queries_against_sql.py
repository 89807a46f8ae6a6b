"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from lakewright.queries import PACKAGES, get_package_queries
from lakewright.workspace import run_concurrently
from tests.support import assert_same_rows, run_sql

JOINING_QUERIES = (
    "merchant_name_repair",
    "payments_amount_outliers",
    "landing_inventory",
    "f2_replica_extract",
    "f2_enrich_stream",
    "customer_golden_record",
    "customer_resolve_incremental",
    "revenue_by_segment_at_sale",
    "lakehouse_full_build",
    "purchase_graph_rank",
    "product_copurchase_top",
)


def queries_with_reference_sql():
    for package in PACKAGES:
        statements = (
            vars(import_module(f"{package}.sql")) if find_spec(f"{package}.sql") else {}
        )
        for name, query in get_package_queries(package).items():
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


def check(spark, query, sql, data_dir):
    try:
        assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, query, sql, sample_dir, odd_dir, empty_dir):
    run_concurrently(
        spark,
        *(
            partial(check, spark, query, sql, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in queries_with_reference_sql() if case.id in JOINING_QUERIES],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, as_if_large, query, sql, odd_dir
):
    check(spark, query, sql, odd_dir)
