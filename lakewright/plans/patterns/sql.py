"""DuckDB reference SQL for the pattern queries that have exact results, computed from the raw tables."""

from lakewright.functions.sql import sum_money
from lakewright.plans.sales.sql import KEYED_SALES_CTE

CUSTOMER_FEATURES = f"""
WITH RECURSIVE {KEYED_SALES_CTE}
SELECT customer_unified_id, (DATE '2024-07-01' - max(txn_date))::INT AS recency_days, count(*) AS n_transactions,
    count(DISTINCT txn_date) AS n_active_days, count(DISTINCT channel) AS n_channels,
    count(DISTINCT source) AS n_sources, {sum_money("net_amount")} AS net_amount
FROM keyed WHERE status = 'paid' AND occurred_at < '2024-07-01' AND customer_unified_id IS NOT NULL GROUP BY ALL
"""

PURCHASE_GRAPH_SEARCH = f"""
WITH RECURSIVE {KEYED_SALES_CTE}, edges AS MATERIALIZED (
    SELECT DISTINCT unnest(['customer', 'product']) AS a_type, unnest([customer_unified_id, product_unified_id]) AS a,
        unnest(['product', 'customer']) AS b_type, unnest([product_unified_id, customer_unified_id]) AS b
    FROM keyed WHERE status = 'paid' AND customer_unified_id IS NOT NULL AND product_unified_id IS NOT NULL
), walks (node_type, node_id, hops, origin_id) AS (
    SELECT 'customer', customer_unified_id, 0, customer_unified_id FROM golden WHERE segment = 'watchlist'
    UNION SELECT b_type, b, hops + 1, min(origin_id) FROM walks JOIN edges ON a_type = node_type AND a = node_id
    WHERE hops < 4 GROUP BY ALL
)
FROM walks QUALIFY row_number() OVER (PARTITION BY node_type, node_id ORDER BY hops, origin_id) = 1
"""

_RANK_ITERATIONS_SQL = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
    SELECT n.node_type, n.node_id, n.degree, 0.15 * any_value(n.score) + 0.85 * sum(s.score / s.degree) AS score
    FROM scores_0 n JOIN edges e USING (node_type, node_id)
    JOIN scores_{step} s ON s.node_type <> e.node_type AND s.node_id = e.other GROUP BY ALL)"""
    for step in range(10)
)

PURCHASE_GRAPH_RANK = f"""
WITH edges AS MATERIALIZED (
    SELECT unnest(['customer', 'product']) AS node_type, unnest([customer_id, product_id]) AS node_id,
        unnest([product_id, customer_id]) AS other, unnest([voided, 0]) AS voided
    FROM (SELECT customer_id, product_id, max(if(upper(trim(status, ' ')) = 'V', 1, 0)) AS voided
        FROM f2_transactions WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
), scores_0 AS MATERIALIZED (
    SELECT node_type, node_id, count(*) AS degree, max(voided) / greatest(sum(max(voided)) OVER (), 1) AS score
    FROM edges GROUP BY node_type, node_id
), {_RANK_ITERATIONS_SQL}
FROM scores_10
"""

PRODUCT_COPURCHASE_TOP = """
WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS n_buyers FROM f2_transactions
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND upper(trim(status, ' ')) = 'P'
    GROUP BY customer_id, product_id
)
SELECT a.product_id, (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS place,
    b.product_id AS other_product_id, count(*) AS n_common, count(*) / (a.n_buyers + b.n_buyers - count(*)) AS jaccard
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n_buyers, b.n_buyers HAVING count(*) >= 2 QUALIFY place <= 5
"""

# Input graph for community detection. The communities themselves have no exact SQL reference.
PURCHASE_EDGES = """
SELECT DISTINCT customer_id, product_id FROM f2_transactions WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""
