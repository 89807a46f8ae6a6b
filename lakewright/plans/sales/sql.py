"""DuckDB reference SQL that computes the expected sales query results from the raw tables."""

import re

from lakewright.functions.sql import (
    SQL_TIME,
    ISO_TIME,
    folded,
    sum_money,
    parse_timestamp,
)
from lakewright.plans.changes.sql import F2_CDC_MERGE, F3_CDC_CURRENT
from lakewright.plans.customers.sql import (
    CRM_CURRENT_CUSTOMERS,
    CRM_SEGMENT_HISTORY,
    RESOLVED_CUSTOMERS_CTE,
)

_NET_AMOUNT_SQL = f"{sum_money('net_amount')} AS net_amount"
_SALES_TOTALS_SQL = f"coalesce(sum(quantity), 0)::BIGINT AS quantity, {_NET_AMOUNT_SQL}"

PRODUCT_UNIFY = f"""
WITH listings AS (
    SELECT 'f2' AS source, product_id::VARCHAR AS source_id, {folded("product_name")} AS name_key,
        {folded("category")} AS category_key FROM f2_products
    UNION ALL SELECT 'f3', sku, {folded("title")}, {folded("category_path[-1]")} FROM f3_catalog
)
SELECT *, min(source || ':' || source_id) OVER product AS product_unified_id, count(*) OVER product AS n_listings
FROM listings WINDOW product AS (PARTITION BY name_key, category_key, if(name_key IS NULL, source || source_id, ''))
"""

# DuckDB measures edit distance in bytes (up to four per character), so levenshtein is only a prefilter.
PRODUCT_FUZZY_CANDIDATES = f"""
WITH products AS (
    SELECT DISTINCT product_unified_id AS id, category_key, name_key FROM ({PRODUCT_UNIFY})
), near AS MATERIALIZED (
    SELECT a.id AS left_id, b.id AS right_id, a.category_key, a.name_key AS x, b.name_key AS y
    FROM products a JOIN products b ON a.category_key IS NOT DISTINCT FROM b.category_key AND a.id < b.id
    WHERE levenshtein(a.name_key, b.name_key) <= 4
)
SELECT left_id, right_id, category_key, x AS left_name, y AS right_name FROM near
WHERE list_bool_or([
    left(x, n) = left(y, n) AND (substr(x, n + 2) IN (substr(y, n + 1), substr(y, n + 2))
        OR substr(x, n + 1) = substr(y, n + 2))
    FOR n IN range(length(x) + 1)])
"""

_DAY_FIRST_TIME_FORMAT = (r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "%d/%m/%Y %H:%M:%S")

TRANSACTIONS_CONFORM = rf"""
SELECT 'f2' AS source, txn_id::VARCHAR AS source_txn_id, customer_id::VARCHAR AS source_customer_id,
    product_id::VARCHAR AS source_product_id, sold_at AS occurred_at, quantity::BIGINT AS quantity,
    (amount - coalesce(discount, 0))::DECIMAL(18, 2) AS net_amount, nullif(lower(trim(channel, ' ')), '') AS channel,
    CASE upper(trim(status, ' ')) WHEN 'P' THEN 'paid' WHEN 'N' THEN 'pending' WHEN 'V' THEN 'voided'
        ELSE 'desconocido' END AS status
FROM ({F2_CDC_MERGE})
UNION ALL
SELECT 'f3', order_ref, account, sku,
    coalesce({parse_timestamp("sold", SQL_TIME, _DAY_FIRST_TIME_FORMAT)}, {parse_timestamp("sold[:19]", ISO_TIME)} - CASE
        WHEN sold[20:] = 'Z' THEN INTERVAL 0 HOUR
        WHEN regexp_full_match(sold[20:], '[+-](0\d|1[0-7]):[0-5]\d')
            THEN (ltrim(sold[20:], '+') || ':00')::INTERVAL END),
    units,
    (try_cast(units::HUGEINT * unit_cents - coalesce(discount_cents, 0) AS DECIMAL(18, 0))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(18, 2),
    nullif(lower(trim(via, ' ')), ''),
    CASE lower(trim(state, ' ')) WHEN 'settled' THEN 'paid' WHEN 'open' THEN 'pending' WHEN 'cancelled' THEN 'voided'
        ELSE 'desconocido' END
FROM ({F3_CDC_CURRENT})
"""

_SALES_WITH_PRODUCTS_CTE = f"""
sales AS MATERIALIZED ({TRANSACTIONS_CONFORM}), products AS ({PRODUCT_UNIFY}), listed AS (
    SELECT s.*, occurred_at::DATE AS txn_date, date_trunc('month', occurred_at)::DATE AS month_start,
        product_unified_id, category_key
    FROM sales s LEFT JOIN products p ON p.source = s.source AND p.source_id = s.source_product_id
)"""

# Must be preceded by WITH RECURSIVE.
KEYED_SALES_CTE = f"""{RESOLVED_CUSTOMERS_CTE}, listed AS (WITH {_SALES_WITH_PRODUCTS_CTE} FROM listed), keyed AS MATERIALIZED (
    SELECT l.*, customer_unified_id FROM listed l LEFT JOIN resolved ON record_key = source || ':' || source_customer_id
)"""

TRANSACTIONS_ATTACH_KEYS = f"""
WITH RECURSIVE {KEYED_SALES_CTE}
SELECT source, source_txn_id, customer_unified_id, product_unified_id, txn_date, quantity, net_amount, channel, status
FROM keyed
"""

TRANSACTIONS_ORPHAN_KEYS = f"""
WITH used AS (
    SELECT source, unnest(['customer', 'product']) AS entity,
        unnest([source_customer_id, source_product_id]) AS source_id, net_amount
    FROM ({TRANSACTIONS_CONFORM})
), masters (source, entity, source_id, gone) AS (
    SELECT 'f2', 'customer', customer_id::VARCHAR, is_deleted IS TRUE FROM f2_customers
    UNION ALL SELECT 'f3', 'customer', account_code, deleted_at IS NOT NULL FROM f3_accounts
    UNION ALL SELECT 'f2', 'product', product_id::VARCHAR, false FROM f2_products
    UNION ALL SELECT 'f3', 'product', sku, false FROM f3_catalog
)
SELECT source, entity, source_id,
    CASE WHEN source_id IS NULL THEN 'missing' WHEN gone THEN 'deleted' ELSE 'unknown' END AS problem,
    count(*) AS n_transactions, {_NET_AMOUNT_SQL}
FROM used LEFT JOIN masters USING (source, entity, source_id) WHERE gone IS NOT FALSE GROUP BY ALL
"""

# The denormalized star schema. Surrogate keys are excluded because their values are implementation-defined.
STAR_ATTRIBUTES = f"""
WITH RECURSIVE {KEYED_SALES_CTE}
SELECT source, source_txn_id, customer_unified_id, segment, product_unified_id, category_key, txn_date,
    isodow(txn_date)::INT AS weekday, channel, status, quantity, net_amount
FROM keyed LEFT JOIN golden USING (customer_unified_id)
"""

GOLD_REVENUE_CUBE = f"""
WITH {_SALES_WITH_PRODUCTS_CTE}
SELECT grouping(month_start, category_key, channel)::INT AS rolled_up, month_start, category_key AS category, channel,
    count(*) AS n_transactions, count(DISTINCT product_unified_id) AS n_products, {_SALES_TOTALS_SQL}
FROM listed WHERE status = 'paid' GROUP BY CUBE (month_start, category_key, channel) HAVING count(*) > 0
"""

REVENUE_BY_SEGMENT_AT_SALE = f"""
WITH RECURSIVE {KEYED_SALES_CTE}
SELECT month_start, segment, count(*) AS n_transactions, count(DISTINCT customer_unified_id) AS n_customers, {_NET_AMOUNT_SQL}
FROM keyed LEFT JOIN ({CRM_SEGMENT_HISTORY}) ON customer_unified_id = 'f1:' || crm_id
    AND occurred_at >= valid_from AND occurred_at < coalesce(valid_to, 'infinity')
WHERE status = 'paid' AND occurred_at IS NOT NULL GROUP BY ALL
"""

LAKEHOUSE_FULL_BUILD = f"""
WITH RECURSIVE {KEYED_SALES_CTE}
SELECT txn_date, category_key AS category, count(*) AS n_transactions,
    count(DISTINCT customer_unified_id) AS n_customers,
    count(DISTINCT product_unified_id) AS n_products, {_SALES_TOTALS_SQL}
FROM keyed WHERE status = 'paid' GROUP BY ALL
"""

LAKEHOUSE_DAILY_REFRESH = f"""
SELECT occurred_at::DATE AS txn_date, source, status, count(*) AS n_transactions, {_SALES_TOTALS_SQL}
FROM ({TRANSACTIONS_CONFORM}) GROUP BY ALL
"""

_GOLD_STATE_SQL = f"""
WITH RECURSIVE {KEYED_SALES_CTE}, paid AS (FROM keyed LEFT JOIN golden USING (customer_unified_id) WHERE status = 'paid')
SELECT gold_table, txn_date, if(gold_table = 'star', NULL, category_key) AS category,
    if(gold_table = 'star', paid.segment, NULL) AS segment, count(*) AS n_transactions,
    count(DISTINCT customer_unified_id) AS n_customers, count(DISTINCT product_unified_id) AS n_products, {_SALES_TOTALS_SQL}
FROM paid, (VALUES ('daily_sales'), ('star')) gold (gold_table) GROUP BY ALL
"""


def _apply_received_cutoff(query: str, cutoff_date: str) -> str:
    change_log_pattern = r"FROM (crm_events|f2_changes|f3_messages)\b"
    return re.sub(
        change_log_pattern,
        rf"FROM (FROM \1 WHERE received_at < '{cutoff_date}')",
        query,
    )


LAKEHOUSE_GOLD_REFRESH = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({_apply_received_cutoff(_GOLD_STATE_SQL, cutoff_date)})"
    for run_no, cutoff_date in enumerate(("2024-06-29", "2024-06-30", "infinity"), 1)
)

SALES_BY_DEMOGRAPHICS = f"""
WITH RECURSIVE {KEYED_SALES_CTE}, people AS (
    SELECT customer_unified_id, arg_min(birth_date, record_key) AS born, arg_min(gender, record_key) AS gender,
        arg_min(city, record_key) AS city
    FROM resolved LEFT JOIN ({CRM_CURRENT_CUSTOMERS}) ON record_key = 'f1:' || crm_id GROUP BY ALL
)
SELECT if(born <= '2024-07-01', year(age(DATE '2024-07-01', born)) // 10 * 10, NULL)::INT AS age_band, gender, city,
    count(DISTINCT people.customer_unified_id) AS n_customers, count(DISTINCT paid.customer_unified_id) AS n_buyers,
    count(status) AS n_transactions, {_NET_AMOUNT_SQL}
FROM people FULL JOIN (FROM keyed WHERE status = 'paid') paid USING (customer_unified_id) GROUP BY ALL
"""
