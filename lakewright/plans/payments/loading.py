"""Load payments from CSV and JSON files in a landing zone."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from lakewright.errors import RejectedInputError
from lakewright.functions.dates import ISO_MILLIS, ISO_TIME
from lakewright.operators.projection import parse_timestamp_if_present
from lakewright.plans.payments.cleaning import PAYMENT_SCHEMA
from lakewright.sources.landing import read_lines, read_objects
from lakewright.sources.records import (
    validate_csv_lines,
    read_json_arrays,
    rejected_lines,
)
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import cached, observe_metrics

log = logging.getLogger(__name__)


class JsonLoadResult(NamedTuple):
    payments: DataFrame
    unreadable_files: DataFrame


def is_payment_file() -> Column:
    return col("object_key").startswith("data/") & col("object_key").endswith(".csv")


def validate_payment_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Validate each line of the payment CSV files, returning either a raw payment or a rejection reason."""
    return validate_csv_lines(
        read_lines(spark, landing_path, is_payment_file()), PAYMENT_SCHEMA
    )


def quarantine_lines(
    validated_lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write rejected lines to ``output_dir`` for repair. In strict mode, raise after writing if there are any."""
    rejects, observation = observe_metrics(
        rejected_lines(validated_lines), n_rows=count("*")
    )
    quarantined = replace_parquet(rejects, output_dir)
    if strict and observation.get["n_rows"]:
        raise RejectedInputError(
            f"{observation.get['n_rows']} payment lines could not be loaded; they are in {output_dir}"
        )
    return quarantined


def load_json_records(
    spark: SparkSession, landing_path: str, output_dir: str
) -> JsonLoadResult:
    """Load JSON payment records into ``output_dir/payments``, parsing ``created_at`` as a timestamp.

    Files that are not a single complete array of objects yield no rows and are listed in ``output_dir/unreadable``.
    """
    objects = read_objects(spark, landing_path).filter(
        col("object_key").endswith(".json")
    )
    with cached(read_json_arrays(objects, PAYMENT_SCHEMA)) as files:
        records = files.select("object_key", inline("records"))
        typed_records = parse_timestamp_if_present(
            records, "created_at", (ISO_MILLIS, ISO_TIME)
        )
        payments = replace_parquet(typed_records, f"{output_dir}/payments")
        failures, observation = observe_metrics(
            files.filter(col("records").isNull()).select("object_key"),
            n_files=count("*"),
        )
        unreadable_files = replace_parquet(failures, f"{output_dir}/unreadable")
    log.info(
        "%d unreadable JSON files are listed in %s/unreadable",
        observation.get["n_files"],
        output_dir,
    )
    return JsonLoadResult(payments, unreadable_files)
