"""SQL views over the published star schema that apply each user group's column-level access policy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lakewright.functions.masking import build_hmac_tokenizer
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.sales.products import PRODUCT_ID
from lakewright.sources.catalog import publish_table, quoted

_FACT_TABLE = "fact_transactions"
_TABLE_KEYS = {_FACT_TABLE: ("source", "source_txn_id")} | {
    f"dim_{name}": (f"{name}_sk",)
    for name in ("date", "product", "channel", "customer")
}


@dataclass(frozen=True)
class TokenizedColumn:
    """Expose ``column`` as a deterministic token, aliased to ``name``, that is opaque without the secret."""

    column: str
    name: str


@dataclass(frozen=True)
class BinnedColumn:
    """Expose ``column`` as a bin index, aliased to ``name``: the number of ``edges`` at or below the value."""

    column: str
    name: str
    edges: Sequence[int | Decimal]


# Visible columns by user group and table. A plain string exposes a column unmasked; unlisted columns are hidden.
GoldPolicy = Mapping[str, Mapping[str, Sequence[str | TokenizedColumn | BinnedColumn]]]

_ANONYMIZED_SALES_COLUMNS = {
    _FACT_TABLE: (
        "source",
        "source_txn_id",
        "status",
        BinnedColumn("net_amount", "amount_band", (0, 10, 100, 1_000, 10_000)),
    ),
    "dim_date": ("txn_date",),
    "dim_product": (PRODUCT_ID, "category_key"),
    "dim_channel": ("channel",),
    "dim_customer": ("segment", TokenizedColumn(UNIFIED_ID, "customer_token")),
}
# Quantity is also hidden from data science, since the amount could be derived from quantity and list price.
SALES_POLICY: GoldPolicy = {
    "operations": {
        **_ANONYMIZED_SALES_COLUMNS,
        _FACT_TABLE: (
            *_ANONYMIZED_SALES_COLUMNS[_FACT_TABLE],
            "quantity",
            "net_amount",
        ),
        "dim_customer": (*_ANONYMIZED_SALES_COLUMNS["dim_customer"], UNIFIED_ID),
    },
    "data_science": _ANONYMIZED_SALES_COLUMNS,
}


def _view_column_sql(rule: str | TokenizedColumn | BinnedColumn) -> str:
    if isinstance(rule, BinnedColumn):
        bin_index_sql = " + ".join(
            f"CAST({quoted(rule.column)} >= {Decimal(edge):f} AS INT)"
            for edge in rule.edges
        )
        return f"{bin_index_sql} AS {quoted(rule.name)}"
    return quoted(rule.name if isinstance(rule, TokenizedColumn) else rule)


def publish_gold_views(
    spark: SparkSession, schema: str, policy: GoldPolicy, secret: str, folder: str
) -> dict[str, DataFrame]:
    """Create a ``schema.sales_for_<group>`` view over the star schema for each group, and return the views by group.

    Tokens are precomputed per group and stored under ``folder`` with their table's join keys, so the secret appears
    in neither the data nor the view definition. Rows added by a refresh have null tokens until this is rerun.
    """
    tokenize = build_hmac_tokenizer(spark, secret)
    views = {}
    for group, rules_by_table in policy.items():
        joins = []
        for table, rules in rules_by_table.items():
            using_clause = f"USING ({', '.join(_TABLE_KEYS[table])})"
            if table != _FACT_TABLE:
                joins.append(f"JOIN {quoted(f'{schema}.{table}')} {using_clause}")
            token_columns = [
                tokenize(
                    concat(lit(f"{group}:"), col(rule.column).cast("string"))
                ).alias(rule.name)
                for rule in rules
                if isinstance(rule, TokenizedColumn)
            ]
            if token_columns:
                token_table = f"{table}_tokens_for_{group}"
                tokens_df = spark.table(quoted(f"{schema}.{table}")).select(
                    *_TABLE_KEYS[table], *token_columns
                )
                publish_table(
                    tokens_df, f"{folder}/{token_table}", f"{schema}.{token_table}"
                )
                joins.append(
                    f"LEFT JOIN {quoted(f'{schema}.{token_table}')} {using_clause}"
                )
        view_name = quoted(f"{schema}.sales_for_{group}")
        select_list = ", ".join(
            _view_column_sql(rule)
            for rules in rules_by_table.values()
            for rule in rules
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {quoted(schema)}.{_FACT_TABLE} {' '.join(joins)}"
        )
        views[group] = spark.table(view_name)
    return views
