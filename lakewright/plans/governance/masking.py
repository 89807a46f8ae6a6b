"""Masked copies of customer data. The secret is only used at write time and is never persisted."""

import os
from collections.abc import Callable, Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, mask

from lakewright.functions.masking import mask_digits, build_hmac_tokenizer
from lakewright.functions.text import digits, lower_trimmed
from lakewright.sources.catalog import create_view, parquet_select_sql
from lakewright.sources.files import Folder
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import cached

SECRET_CONFIG_KEY = "spark.lakewright.masking.secret"
SECRET_ENV_VAR = "LAKEWRIGHT_MASKING_SECRET"


class Access(Enum):
    """A user group's access level for a column. Columns not listed in the group's policy are hidden."""

    CLEAR = "clear"
    LAST_DIGITS = "last_digits"
    SHAPE = "shape"
    TOKEN = "token"


Policy = Mapping[str, Mapping[str, Access]]

CRM_POLICY: Policy = {
    "operations": {
        "crm_id": Access.CLEAR,
        "full_name": Access.CLEAR,
        "email": Access.TOKEN,
        "phone": Access.LAST_DIGITS,
        "address": Access.CLEAR,
        "social_id": Access.LAST_DIGITS,
        "city": Access.CLEAR,
        "segment": Access.CLEAR,
    },
    "data_science": {
        "crm_id": Access.CLEAR,
        "email": Access.TOKEN,
        "city": Access.CLEAR,
        "segment": Access.CLEAR,
    },
}


def get_masking_secret(spark: SparkSession) -> str:
    """Read the masking secret from the Spark session config or the environment. There is no default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None) or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(
            f"supply the masking secret in {SECRET_CONFIG_KEY} or {SECRET_ENV_VAR}"
        )
    return secret


def mask_columns(
    df: DataFrame, rules: Mapping[str, Access], tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Select and mask the columns in ``rules``. Tokens go in ``<column>_token`` and ignore case and surrounding spaces."""
    maskers = {
        Access.CLEAR: lambda name: col(name),
        Access.LAST_DIGITS: lambda name: mask_digits(col(name).cast("string")).alias(
            name
        ),
        Access.SHAPE: lambda name: mask(col(name).cast("string")).alias(name),
        Access.TOKEN: lambda name: tokenize(
            lower_trimmed(col(name).cast("string"))
        ).alias(f"{name}_token"),
    }
    return df.select(*(maskers[Access(access)](name) for name, access in rules.items()))


def publish_masked_views(
    df: DataFrame, policy: Policy, secret: str, folder: str, schema: str
) -> dict[str, DataFrame]:
    """Write a masked copy to ``folder/<group>`` and create the view ``schema.<group>`` for each group in ``policy``.

    Each view reads only its group's copy, so access can also be enforced with storage permissions. Tokens are
    group-specific and cannot be joined across groups.
    """
    spark, views = df.sparkSession, {}
    tokenize = build_hmac_tokenizer(spark, secret)
    with cached(
        df.select(*sorted({name for rules in policy.values() for name in rules}))
    ) as projected_df:
        for group, rules in policy.items():
            masked_df = mask_columns(
                projected_df,
                rules,
                lambda text, prefix=f"{group}:": tokenize(concat(lit(prefix), text)),
            )
            group_folder = Folder(spark, f"{folder}/{group}")
            replace_parquet(masked_df, group_folder.uri)
            views[group] = create_view(
                spark,
                f"{schema}.{group}",
                parquet_select_sql(group_folder, masked_df.columns),
                group_folder,
            )
    return views


def mask_instruments(
    customers: DataFrame, accounts: DataFrame, secret: str, folder: str
) -> DataFrame:
    """Write masked card and bank account numbers, with a token for detecting numbers shared between customers."""
    cards = customers.select(
        lit("f2"), col("customer_id").cast("string"), digits(col("card_number"))
    )
    bank_accounts = accounts.select(
        lit("f3"), "account_code", digits(col("bank_account"))
    )
    instruments = cards.union(bank_accounts).toDF("source", "source_id", "number")
    tokenize = build_hmac_tokenizer(customers.sparkSession, secret)
    masked_df = instruments.select(
        "source",
        "source_id",
        mask_digits(col("number")).alias("masked_number"),
        tokenize(col("number")).alias("number_token"),
    )
    return replace_parquet(masked_df, folder)
