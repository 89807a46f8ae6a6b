"""Reports and statistics over raw payments.

Payments are pre-aggregated before window functions are applied to limit skew. Even a merchant
with a third of all rows contributes only one row per day or lag value to its window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    split_part,
    substring,
    try_divide,
    unix_date,
    when,
)

from lakewright.functions.cleaning import finite_or_null, nan_to_null
from lakewright.functions.dates import month_start
from lakewright.operators.profiling import distinct_sketch, profile_columns
from lakewright.operators.projection import single_row, union_all
from lakewright.operators.quantiles import describe
from lakewright.operators.skew import lookup
from lakewright.plans.payments.cleaning import (
    PAYMENT_COLUMNS,
    clean_payments,
    cleaning_expressions,
)
from lakewright.plans.payments.summary import (
    filter_valid_summary_keys,
    summarize,
    additive_measures,
    totals,
    with_mean,
)
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import materialize

ESTIMATED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def profile_stages(raw_df: DataFrame) -> DataFrame:
    """Profile row counts, types and nulls per column of raw, cleaned and summarized payments. Raw NaNs count as null."""
    raw_columns = {
        name: nan_to_null(raw_df[name]) if name == "amount" else raw_df[name]
        for name in PAYMENT_COLUMNS
    }
    stages = {"raw": raw_columns, "clean": raw_columns | cleaning_expressions()}
    wide_df = raw_df.select(
        *(
            stages[stage][name].alias(f"{stage} {name}")
            for stage in stages
            for name in raw_columns
        )
    )
    stage, name = (split_part("column_name", lit(" "), lit(part)) for part in (1, 2))
    detail_profile = profile_columns(wide_df).select(stage.alias("stage"), "*")
    detail_profile = detail_profile.withColumns(
        {"ordinal": col("ordinal") % len(raw_columns), "column_name": name}
    )
    return detail_profile.unionByName(
        profile_columns(summarize(clean_payments(raw_df))).withColumn(
            "stage", lit("summary")
        )
    )


def _amounts_by_scope(raw_df: DataFrame) -> DataFrame:
    """Emit each amount (null if non-finite) in the ``all`` scope and, if it has a merchant, the ``merchant`` scope."""
    scopes = when(col("name").isNull(), lit(["all"])).otherwise(
        lit(["all", "merchant"])
    )
    amounts = raw_df.select(
        explode(scopes).alias("scope"),
        "name",
        finite_or_null(col("amount")).alias("amount"),
    )
    return amounts.withColumn("name", when(col("scope") == "merchant", col("name")))


def profile_amounts(raw_df: DataFrame) -> DataFrame:
    """Compute exact statistics of finite amounts per merchant and overall. Empty input still yields the overall row."""
    overall_row = single_row(raw_df.sparkSession, scope=lit("all"))
    return describe(
        union_all([_amounts_by_scope(raw_df), overall_row]),
        ["scope", "name"],
        col("amount"),
    )


def estimate_quantiles(
    raw_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate quantiles of finite amounts using mergeable sketches, in one pass with one small shuffle."""
    estimates = percentile_approx(
        "amount", list(ESTIMATED_QUANTILES.values()), accuracy
    )
    quantile_columns = (
        estimates[i].alias(name) for i, name in enumerate(ESTIMATED_QUANTILES)
    )
    amounts = _amounts_by_scope(raw_df).filter(col("amount").isNotNull())
    return amounts.groupBy("scope", "name").agg(
        count("*").alias("n_values"), *quantile_columns
    )


def find_amount_outliers(raw_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find payments more than ``iqr_multiplier`` interquartile ranges outside their merchant's exact quartiles."""
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    payments = raw_df.filter(
        col("name").isNotNull() & finite_or_null(amount).isNotNull()
    ).select("id", "name", "amount")
    quartiles = materialize(
        describe(payments, ["name"], amount).select("name", "q1", "q3"), "quartiles"
    )
    return (
        lookup(payments, quartiles, ["name"], "inner")
        .filter(
            (amount > q3 + iqr_multiplier * (q3 - q1))
            | (amount < q1 - iqr_multiplier * (q3 - q1))
        )
        .select("id", "name", "amount", "q1", "q3")
    )


def store_id_sketches(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch of payment ids for each merchant and landing month."""
    sketches = (
        raw_df.filter(col("name").isNotNull())
        .groupBy("name", month_start(col("landed_at")).alias("month_start"))
        .agg(count("id").alias("n_ids"), distinct_sketch(col("id")).alias("sketch"))
    )
    return replace_parquet(sketches, output_dir)


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payment counts per merchant, by month and for ``all`` time, using only the stored sketches."""
    periods = array(substring(col("month_start").cast("string"), 1, 7), lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("name", "period")
        .agg(F.sum("n_ids").alias("n_ids"), estimate.alias("approx_distinct_ids"))
    )


def compute_monthly_rollup(raw_df: DataFrame) -> DataFrame:
    """Compute totals per merchant and month, subtotals for each and a grand total, labelled by ``grain``."""
    paid_amount = F.sum(
        when(col("status") == "paid", col("amount")).otherwise(0.0)
    ).alias("paid_amount")
    monthly_totals = (
        filter_valid_summary_keys(clean_payments(raw_df))
        .groupBy("name", month_start(col("created_at")).alias("month_start"))
        .agg(*additive_measures(), paid_amount)
    )
    grain = get(
        lit(["merchant_month", "merchant", "month", "total"]), grouping_id().cast("int")
    )
    measures = ["total_amount", "paid_amount", "conteo_transacciones", "n_rows"]
    cube = monthly_totals.cube("name", "month_start").agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    return with_mean(cube.select("grain", "name", "month_start", *measures))


def compute_rolling_totals(raw_df: DataFrame) -> DataFrame:
    """Compute each merchant's daily total, rolling totals over seven calendar days and cumulative total."""
    daily_totals = totals(clean_payments(raw_df)).withColumn(
        "created_on", col("created_at").cast("date")
    )
    cumulative_window = Window.partitionBy("name").orderBy(unix_date("created_on"))
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return daily_totals.select(
        "name",
        "created_on",
        "total_amount",
        F.sum("total_amount").over(rolling_window).alias("amount_7d"),
        F.sum("conteo_transacciones").over(rolling_window).alias("count_7d"),
        F.sum("total_amount").over(cumulative_window).alias("amount_to_date"),
    )


def compute_settlement_lag(raw_df: DataFrame) -> DataFrame:
    """Compute per-merchant statistics of days from creation to payment, and count unpaid and backdated payments."""
    lag, n_payments = col("lag"), col("count")
    lag_counts = (
        filter_valid_summary_keys(clean_payments(raw_df))
        .groupBy("name", datediff("paid_at", "created_at").alias("lag"))
        .count()
    )
    settled_lag = when(lag >= 0, lag)
    n_settled = when(lag >= 0, n_payments).otherwise(0)
    merchant_window = Window.partitionBy("name")
    reaches_p90 = (
        F.sum(n_settled).over(merchant_window.orderBy("lag")) * 10
        >= F.sum(n_settled).over(merchant_window) * 9
    )
    return (
        lag_counts.withColumn("covers_most", reaches_p90)
        .groupBy("name")
        .agg(
            F.sum(n_payments).alias("n_payments"),
            F.sum(when(lag.isNull(), n_payments).otherwise(0)).alias("n_unpaid"),
            F.sum(when(lag < 0, n_payments).otherwise(0)).alias("n_backdated"),
            F.sum(n_settled).alias("n_settled"),
            try_divide(F.sum(settled_lag * n_payments), F.sum(n_settled)).alias(
                "mean_days"
            ),
            F.min(when(col("covers_most"), settled_lag)).alias("p90_days"),
            F.max(settled_lag).alias("max_days"),
        )
    )
