"""Reference DuckDB SQL that computes the expected final results of the streaming queries from the raw tables."""

from lakewright.plans.changes.sql import F3_MESSAGES_CTE
from lakewright.plans.payments.sql import VALIDATED_LINES_CTE, PAYMENTS_SUMMARY
from lakewright.plans.sales.sql import PRODUCT_UNIFY, TRANSACTIONS_CONFORM
from lakewright.plans.stations.sql import (
    STATE_ORDER_DESC,
    RECORDS,
    STATE_COLUMNS,
    history_columns,
)

_SAMPLES = f"{RECORDS}, samples AS (FROM kept WHERE reported_at BETWEEN polled_at - INTERVAL 2 HOUR AND polled_at)"

# The bronze layer without payloads, since their JSON formatting is unspecified.
BRONZE_ENVELOPES = """
SELECT *, received_at::DATE AS ingest_date FROM (
    SELECT 'f3' AS source, shard, log_offset AS sequence_no, order_ref AS message_key, received_at FROM f3_messages
    UNION ALL SELECT 'f2', NULL, lsn, txn_id::VARCHAR, received_at FROM f2_changes
    UNION ALL SELECT 'f1', NULL, event_id, crm_id, received_at FROM crm_events
)
"""

BRONZE_REPLAY = TRANSACTIONS_CONFORM

PAYMENTS_LOAD_LEDGER_STREAM = f"""
WITH {VALIDATED_LINES_CTE}
SELECT object_key,
    CASE WHEN any_value(body) = '' THEN 'empty' WHEN NOT bool_and(good_header) THEN 'bad_header'
        ELSE 'loaded' END AS load_state,
    count(*) FILTER (good_header AND reason IS NULL) AS n_accepted, count(reason) FILTER (good_header) AS n_rejected,
    coalesce(sum(amount) FILTER (reason IS NULL), 0) AS total_amount
FROM landing_objects LEFT JOIN judged USING (object_key) WHERE object_key LIKE 'data/%.csv' GROUP BY ALL
"""

PAYMENTS_SUMMARY_STREAM = PAYMENTS_SUMMARY
PAYMENTS_DEDUP_STREAM = "SELECT DISTINCT * EXCLUDE (landed_at) FROM payments_raw"
STATION_STATUS_STREAM = (
    f"WITH {RECORDS} SELECT response_id, {history_columns('reported_at')} FROM kept"
)

STATION_LATEST_STATUS_STREAM = f"""
WITH {RECORDS}
SELECT station_id, reported_at, {STATE_COLUMNS} FROM kept WHERE reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, {STATE_ORDER_DESC}) = 1
"""

STATION_HOURLY_AVAILABILITY_STREAM = f"""
WITH {_SAMPLES}
SELECT station_id, date_trunc('hour', reported_at) AS hour_start, count(*) AS n_samples,
    avg(bikes_available) AS mean_bikes,
    min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
    count(*) FILTER (bikes_available <= 0) AS n_empty, count(*) FILTER (docks_available <= 0) AS n_full
FROM samples GROUP BY ALL
"""

STATION_REPORT_SESSIONS_STREAM = f"""
WITH {_SAMPLES}, marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at)
        + INTERVAL 4 HOUR AS opens
    FROM samples
)
SELECT station_id, min(reported_at) AS first_report, max(reported_at) AS last_report, count(*) AS n_samples
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY station_id ORDER BY reported_at) AS session FROM marked)
GROUP BY station_id, session
"""

F3_DEAD_LETTERS = f"""
WITH {F3_MESSAGES_CTE}
SELECT DISTINCT shard, log_offset, received_at, order_ref, reason, payload FROM messages WHERE reason IS NOT NULL
"""

F2_ENRICH_STREAM = f"""
SELECT DISTINCT lsn, txn_id, op, sold_at, (amount - coalesce(discount, 0))::DECIMAL(18, 2) AS net_amount,
    product_unified_id, category_key
FROM f2_changes LEFT JOIN ({PRODUCT_UNIFY}) ON source = 'f2' AND source_id = product_id::VARCHAR WHERE op <> 'd'
"""
