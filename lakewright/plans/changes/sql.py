"""DuckDB reference SQL that computes the expected results of the CDC queries from the raw tables."""

from lakewright.functions.sql import sum_money

_SALE_COLUMNS = (
    "customer_id",
    "product_id",
    "sold_at",
    "quantity",
    "amount",
    "discount",
    "channel",
    "status",
)
_SALE_COLUMNS_SQL = ", ".join(_SALE_COLUMNS)


def _f2_state_sql(changes: str) -> str:
    return f"""
    SELECT txn_id, {_SALE_COLUMNS_SQL}, lsn AS last_lsn FROM {changes}
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY lsn DESC) = 1 AND op <> 'd'
    UNION ALL
    SELECT *, NULL FROM f2_transactions WHERE txn_id NOT IN (SELECT txn_id FROM {changes})"""


F3_MESSAGES_CTE = """
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p,
        CASE WHEN json_type(p) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN order_ref IS NULL THEN 'no_key'
            WHEN coalesce(p ->> 'op', '') NOT IN ('c', 'u', 'd') THEN 'bad_op'
            WHEN coalesce(json_type(p, 'lsn'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_lsn'
            WHEN (p ->> 'op') <> 'd' AND json_type(p, 'after') IS DISTINCT FROM 'OBJECT' THEN 'no_row'
        END AS reason
    FROM f3_messages WHERE payload IS NOT NULL
)"""

F2_REPLICA_EXTRACT = """
SELECT t.*, product_name, category FROM f2_transactions t LEFT JOIN f2_products USING (product_id)
WHERE sold_at >= '2024-03-01' AND sold_at < '2024-04-01'
"""

F2_CDC_MERGE = _f2_state_sql("f2_changes")

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN before.{c} IS DISTINCT FROM after.{c} THEN '{c}' END"
    for c in _SALE_COLUMNS
)

F2_CHANGE_AUDIT = f"""
WITH versions AS (
    SELECT DISTINCT lsn, txn_id, committed_at, op, struct_pack({_SALE_COLUMNS_SQL}) AS after FROM f2_changes
    UNION ALL SELECT NULL, txn_id, NULL, 'c', struct_pack({_SALE_COLUMNS_SQL}) FROM f2_transactions
), steps AS (
    SELECT *, lag(lsn) OVER txn AS previous_lsn, coalesce(lag(op) OVER txn, 'd') <> 'd' AS existed,
        lag(after) OVER txn AS before
    FROM versions WINDOW txn AS (PARTITION BY txn_id ORDER BY lsn NULLS FIRST)
)
SELECT lsn, txn_id, committed_at, previous_lsn,
    CASE WHEN op = 'd' THEN if(existed, 'delete', 'no_change') WHEN NOT existed THEN 'insert'
        WHEN len(altered) > 0 THEN 'update' ELSE 'no_change' END AS effect,
    if(effect = 'update', altered, []) AS changed_columns
FROM (SELECT *, [c FOR c IN [{_CHANGED_COLUMNS_SQL}] IF c IS NOT NULL] AS altered FROM steps) WHERE lsn IS NOT NULL
"""

F2_MONTH_END_RESTATEMENT = " UNION ALL ".join(
    f"""SELECT DATE '{close_date}' AS as_of, date_trunc('month', sold_at)::DATE AS month_start, count(*) AS n_transactions,
        {sum_money("amount - coalesce(discount, 0)")} AS net_amount
    FROM ({_f2_state_sql(f"(FROM f2_changes WHERE committed_at < '{close_date}')")}) GROUP BY month_start"""
    for close_date in ("2024-05-01", "2024-06-01", "2024-07-01")
)

F3_CDC_CURRENT = f"""
WITH {F3_MESSAGES_CTE}
SELECT order_ref, (p ->> 'lsn')::BIGINT AS lsn, p ->> '$.after.account' AS account, p ->> '$.after.sku' AS sku,
    p ->> '$.after.sold' AS sold, (p ->> '$.after.units')::BIGINT AS units,
    (p ->> '$.after.unit_cents')::BIGINT AS unit_cents, (p ->> '$.after.discount_cents')::BIGINT AS discount_cents,
    p ->> '$.after.via' AS via, p ->> '$.after.state' AS state
FROM messages WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY lsn DESC, shard DESC, log_offset DESC) = 1
    AND (p ->> 'op') <> 'd'
"""

F3_OFFSET_GAPS = """
SELECT shard, try(log_offset + 1) AS gap_start, lead(log_offset) OVER log - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_missing, received_at AS received_before, lead(received_at) OVER log AS received_after
FROM f3_messages WINDOW log AS (PARTITION BY shard ORDER BY log_offset) QUALIFY n_missing > 0
"""

CHANGE_LOG_ACCOUNTING = f"""
WITH {F3_MESSAGES_CTE}, deliveries AS (
    SELECT 'f3' AS source, received_at, order_ref AS key, shard, log_offset, try_cast(p ->> 'lsn' AS BIGINT) AS lsn,
        p ->> 'op' AS op, if(reason IS NULL, NULL, 'unusable') AS fault FROM messages
    UNION ALL SELECT 'f3', received_at, order_ref, shard, log_offset, NULL, NULL, 'marker'
    FROM f3_messages WHERE payload IS NULL
    UNION ALL SELECT 'f2', received_at, txn_id::VARCHAR, 0, lsn, lsn, op, NULL FROM f2_changes
), fates AS (
    SELECT source, received_at::DATE AS received_on, CASE
        WHEN row_number() OVER (PARTITION BY source, shard, log_offset) > 1 THEN 'repeat'
        WHEN fault IS NOT NULL THEN fault
        WHEN rank() OVER (PARTITION BY source, key, fault ORDER BY lsn DESC, shard DESC, log_offset DESC) > 1
            THEN 'superseded'
        WHEN op = 'd' THEN 'deleting' ELSE 'current' END AS fate
    FROM deliveries
)
SELECT source, received_on, count(*) AS n_delivered, count(*) FILTER (fate = 'repeat') AS n_repeats,
    count(*) FILTER (fate = 'marker') AS n_markers, count(*) FILTER (fate = 'unusable') AS n_unusable,
    count(*) FILTER (fate = 'superseded') AS n_superseded, count(*) FILTER (fate = 'deleting') AS n_deleting,
    count(*) FILTER (fate = 'current') AS n_current
FROM fates GROUP BY ALL
"""

CHANGE_DELIVERY_LAG = """
WITH lags AS (
    SELECT *, trunc(date_diff('microsecond', changed_at, received_at) / 1e6) AS seconds FROM (
        SELECT 'f1' AS source, updated_at AS changed_at, received_at FROM crm_events
        UNION ALL SELECT 'f2', committed_at, received_at FROM f2_changes
    )
)
SELECT source, date_trunc('week', received_at)::DATE AS week_start, count(seconds) AS n_timed,
    quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
    quantile_cont(seconds, 0.99) AS p99_seconds, max(seconds) AS max_seconds
FROM lags GROUP BY ALL
"""
