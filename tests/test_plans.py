"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lakewright.queries import get_all_queries
from tests.support import final_plan

# The JVM interprets generated methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000

# Maximum shuffles allowed for joins and aggregations in each query that runs as a single lazy plan.
SHUFFLE_COUNTS = {
    "payments_csv_ingest": 0,
    "payments_date_normalize": 0,
    "payments_summary": 1,
    "payments_quality_rates": 1,
    "payments_deduplicate": 1,
    "payments_amount_quantiles_approx": 1,
    "payments_status_counts": 2,
    "payments_text_profile": 2,
    "payments_monthly_rollup": 2,
    "payments_settlement_lag": 2,
    "merchant_rolling_totals": 2,
    "landing_type_inference": 1,
    "station_feed_audit": 1,
    "station_feed_health": 1,
    "station_feed_field_census": 2,
    "f2_month_end_restatement": 2,
    "contacts_normalize": 1,
    "customer_fuzzy_candidates": 2,
}


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_is_parallel_and_within_jit_and_shuffle_limits(
    spark, odd_dir, capsys, name
):
    result_df = get_all_queries()[name](spark, odd_dir)
    plan = final_plan(result_df)
    assert (
        len(re.findall(r"\bExchange .*ENSURE_REQUIREMENTS", plan))
        <= SHUFFLE_COUNTS[name]
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan
    )
    result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_summary_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, odd_dir
):
    plan = final_plan(get_all_queries()["payments_summary"](spark, odd_dir))
    assert (
        "ReadSchema: struct<id:string,name:string,amount:double,created_at:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(name)]" in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize("name", ["station_feed_audit", "transactions_orphan_keys"])
def test_filters_do_not_reparse_json(spark, odd_dir, name):
    assert final_plan(get_all_queries()[name](spark, odd_dir)).count("from_json(") == 1
