"""Payment jobs that run against a directory of raw tables and write any output to scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.operators.ordering import preview
from lakewright.operators.profiling import predicate_rates, profile_text
from lakewright.plans.payments import cleaning, loading, publishing, reports, summary
from lakewright.sources.records import get_accepted_rows
from lakewright.sources.tables import read_table, table_path
from lakewright.workspace import scratch_folder, scratch_schema


def _read_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments_raw")


def _landing_path(data_dir: str) -> str:
    return table_path(data_dir, "landing_objects")


def payments_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a SQL table of total, count and mean per merchant and date from the payment CSV files."""
    table = f"{scratch_schema('payments')}.summary"
    return publishing.publish_summary(
        spark, _landing_path(data_dir), scratch_folder(spark, "payments"), table
    ).summary


def payments_detail_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all cleaned, typed payments as a SQL table and return its contents."""
    table = f"{scratch_schema('payments')}.detail"
    return publishing.publish_detail(
        _read_raw_payments(spark, data_dir), scratch_folder(spark, "payments"), table
    )


def payments_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct payments per merchant and cleaned status."""
    return publishing.count_by_status(
        cleaning.clean_payments(_read_raw_payments(spark, data_dir))
    )


def payments_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the payment CSV files as typed raw rows."""
    return get_accepted_rows(
        loading.validate_payment_files(spark, _landing_path(data_dir))
    )


def payments_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payment lines and files that failed to load and return them with their rejection reasons."""
    validated_lines = loading.validate_payment_files(spark, _landing_path(data_dir))
    return loading.quarantine_lines(
        validated_lines, scratch_folder(spark, "quarantine")
    )


def json_records_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON payment records in the landing zone to Parquet, parsing ``created_at`` as a timestamp."""
    return loading.load_json_records(
        spark, _landing_path(data_dir), scratch_folder(spark, "records")
    ).payments


def payments_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned payments for downstream systems as JSON records with ISO dates and explicit nulls."""
    return publishing.export_json(
        _read_raw_payments(spark, data_dir), scratch_folder(spark, "export")
    )


def payments_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, types and null counts per column at each stage of the payments job."""
    return reports.profile_stages(_read_raw_payments(spark, data_dir))


def payments_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount statistics, overall and per merchant."""
    return reports.profile_amounts(_read_raw_payments(spark, data_dir))


def payments_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each raw text column."""
    return profile_text(
        _read_raw_payments(spark, data_dir),
        [name for name in cleaning.PAYMENT_COLUMNS if name != "amount"],
    )


def payments_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation rate of each data quality rule per landing date."""
    payments = _read_raw_payments(spark, data_dir).withColumn(
        "landed_on", col("landed_at").cast("date")
    )
    return predicate_rates(payments, ["landed_on"], cleaning.quality_violation_rules())


def payments_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payment dates using all known formats, rather than the single format used by default cleaning."""
    return cleaning.normalize_dates(_read_raw_payments(spark, data_dir))


def payments_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently landed version of each payment."""
    return cleaning.deduplicate_payments(_read_raw_payments(spark, data_dir))


def merchant_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed and missing merchant names to one canonical name per company."""
    return cleaning.build_canonical_name_mapping(_read_raw_payments(spark, data_dir))


def payments_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amounts are outliers for their merchant."""
    return reports.find_amount_outliers(_read_raw_payments(spark, data_dir))


def payments_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the amounts, overall and per merchant."""
    return reports.estimate_quantiles(_read_raw_payments(spark, data_dir))


def payments_distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payment counts per merchant, by landing month and for all time."""
    sketches = reports.store_id_sketches(
        _read_raw_payments(spark, data_dir), scratch_folder(spark, "sketches")
    )
    return reports.estimate_distinct_ids(sketches)


def payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, count and mean per merchant and date from the raw payments table."""
    return summary.summarize(
        cleaning.clean_payments(_read_raw_payments(spark, data_dir))
    )


def payments_summary_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary sorted by merchant and date, with a sequential row index."""
    return summary.write_ordered(
        payments_summary(spark, data_dir), scratch_folder(spark, "ordered")
    )


def payments_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the sorted summary, with its total row count."""
    return preview(
        payments_summary(spark, data_dir), summary.SUMMARY_KEYS, total_name="n_groups"
    )


def payments_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2024-06-29", "2024-06-30"),
) -> DataFrame:
    """Build the stored summary incrementally, with one run per cutoff and a final run for the remaining rows."""
    output_dir = scratch_folder(spark, "summary")
    for cutoff in (*cutoffs, None):
        summary.update_summary(_read_raw_payments(spark, data_dir), output_dir, cutoff)
    return summary.read_summary(spark, output_dir)


def payments_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per merchant, with subtotals and a grand total."""
    return reports.compute_monthly_rollup(_read_raw_payments(spark, data_dir))


def merchant_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative totals per merchant."""
    return reports.compute_rolling_totals(_read_raw_payments(spark, data_dir))


def payments_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the days from creation to payment for each merchant."""
    return reports.compute_settlement_lag(_read_raw_payments(spark, data_dir))
