"""DuckDB reference SQL that computes the expected results of the payment queries from the raw tables."""

from lakewright.functions.sql import ALL_FORMATS, ISO_DATE, ISO_TIME, parse_timestamp
from lakewright.plans.landing.sql import CSV_LINES_CTE, DECIMAL_PATTERN

VALIDATED_LINES_CTE = f"""{CSV_LINES_CTE},
judged AS (
    SELECT object_key, line, header = 'id,name,company_id,amount,status,created_at,paid_at' AS good_header,
        CASE WHEN NOT good_header THEN 'bad_header' WHEN len(fields) > 7 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(fields[4], '{DECIMAL_PATTERN}') THEN 'bad_amount' END AS reason,
        fields[1] AS id, fields[2] AS name, fields[3] AS company_id, try_cast(fields[4] AS DOUBLE) AS amount,
        fields[5] AS status, fields[6] AS created_at, fields[7] AS paid_at
    FROM csv_lines WHERE object_key LIKE 'data/%' AND good_header = (line_no > 1)
), accepted AS (
    SELECT * EXCLUDE (line, good_header, reason) FROM judged WHERE reason IS NULL
)"""


def _build_clean_cte(source: str) -> str:
    return f"""
clean AS (
    SELECT id, name, company_id, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount,
        CASE WHEN status IS NULL OR status IN ('0xFFFF', '', ' ') THEN 'desconocido' ELSE status END AS status,
        {parse_timestamp("created_at", ISO_DATE)} AS created_at, {parse_timestamp("paid_at", ISO_DATE)} AS paid_at
    FROM {source}
), counted AS (
    SELECT * FROM clean WHERE name IS NOT NULL AND created_at IS NOT NULL
), summary AS (
    SELECT name, created_at, sum(amount) AS total_amount, count(id) AS conteo_transacciones, avg(amount) AS promedio
    FROM counted GROUP BY ALL
)"""


_CLEAN_CTE = _build_clean_cte("payments_raw")

PAYMENTS_SUMMARY_PUBLISH = (
    f"WITH {VALIDATED_LINES_CTE}, {_build_clean_cte('accepted')} FROM summary"
)
PAYMENTS_CSV_INGEST = f"WITH {VALIDATED_LINES_CTE} FROM accepted"
PAYMENTS_CSV_QUARANTINE = f"WITH {VALIDATED_LINES_CTE} SELECT object_key, reason, line FROM judged WHERE reason IS NOT NULL"
PAYMENTS_DETAIL_PUBLISH = f"WITH {_CLEAN_CTE} FROM clean"
PAYMENTS_STATUS_COUNTS = f"WITH {_CLEAN_CTE} SELECT name, status, count(DISTINCT id) AS cantidad FROM clean GROUP BY ALL"
PAYMENTS_SUMMARY = f"WITH {_CLEAN_CTE} FROM summary"
PAYMENTS_SUMMARY_INCREMENTAL = PAYMENTS_SUMMARY

PAYMENTS_SUMMARY_ORDERED = f"""
WITH {_CLEAN_CTE} SELECT row_number() OVER (ORDER BY name, created_at) - 1 AS row_index, * FROM summary
"""

PAYMENTS_SUMMARY_PREVIEW = f"""
SELECT *, count(*) OVER () AS n_groups FROM ({PAYMENTS_SUMMARY_ORDERED})
QUALIFY row_index < 5 OR row_index >= n_groups - 5
"""

JSON_RECORDS_TO_PARQUET = rf"""
WITH documents AS (
    SELECT object_key, try_cast(body AS JSON) AS document FROM landing_objects WHERE object_key LIKE '%.json'
), records AS (
    SELECT object_key, unnest(document -> '$[*]') AS r FROM documents WHERE json_type(document) = 'ARRAY'
)
SELECT object_key, r ->> 'id' AS id, r ->> 'name' AS name, r ->> 'company_id' AS company_id,
    (r ->> 'amount')::DOUBLE AS amount, r ->> 'status' AS status,
    {parse_timestamp("r ->> 'created_at'", ISO_TIME, (ISO_TIME[0] + "[.][0-9]{3}", ISO_TIME[1] + ".%g"))} AS created_at,
    r ->> 'paid_at' AS paid_at
FROM records QUALIFY bool_and(coalesce(json_type(r), 'NULL') = 'OBJECT') OVER (PARTITION BY object_key)
"""

PAYMENTS_JSON_EXPORT = f"""
WITH {_CLEAN_CTE}
SELECT * REPLACE (
    CASE WHEN isfinite(amount) THEN round(amount, 10) END AS amount,
    strftime(created_at, '%Y-%m-%dT00:00:00.000') AS created_at, strftime(paid_at, '%Y-%m-%dT00:00:00.000') AS paid_at)
FROM clean
"""


def _stage_profile_sql(stage: str, source: str, **column_types: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count({name}) AS n_filled, count(*) - count({name}) AS n_null FROM {source}"""
        for ordinal, (name, data_type) in enumerate(column_types.items())
    )


_BASE_COLUMN_TYPES = {
    "id": "string",
    "name": "string",
    "company_id": "string",
    "amount": "double",
    "status": "string",
}
_MEASURE_TYPES = {
    "total_amount": "double",
    "conteo_transacciones": "bigint",
    "promedio": "double",
}

PAYMENTS_STAGE_PROFILE = f"""
WITH {_CLEAN_CTE}, raw AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM payments_raw)
{_stage_profile_sql("raw", "raw", **_BASE_COLUMN_TYPES, created_at="string", paid_at="string")}
UNION ALL {_stage_profile_sql("clean", "clean", **_BASE_COLUMN_TYPES, created_at="timestamp", paid_at="timestamp")}
UNION ALL {_stage_profile_sql("summary", "summary", name="string", created_at="timestamp", **_MEASURE_TYPES)}
"""

PAYMENTS_AMOUNT_PROFILE = """
SELECT if(grouping(name) = 1, 'all', 'merchant') AS scope, name, count(x) AS n_values, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT name, CASE WHEN isfinite(amount) THEN amount END AS x FROM payments_raw)
GROUP BY ROLLUP (name) HAVING grouping(name) = 1 OR name IS NOT NULL
"""

PAYMENTS_TEXT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_filled, count(*) AS n_unique,
        first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS value, count(*) AS n FROM payments_raw WHERE {name} IS NOT NULL GROUP BY ALL)"""
    for name in ("id", "name", "company_id", "status", "created_at", "paid_at")
)

PAYMENTS_QUALITY_RATES = f"""
WITH faults AS (
    SELECT landed_at::DATE AS landed_on, id IS NULL AS missing_id, name IS NULL AS missing_name,
        amount IS NULL OR isnan(amount) AS missing_amount,
        status IS NULL OR status IN ('0xFFFF', '', ' ') AS junk_status,
        {parse_timestamp("created_at", ISO_DATE)} IS NULL AS bad_created_at,
        missing_name OR bad_created_at AS lost_from_summary
    FROM payments_raw
)
SELECT landed_on, rule, count(*) AS n_rows, count(*) FILTER (hit) AS n_hits, n_hits / n_rows AS rate
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE landed_on) INTO NAME rule VALUE hit) GROUP BY landed_on, rule
"""

_DATE_FORMAT_CASES_SQL = " ".join(
    f"WHEN {parse_timestamp('p.created_at', fmt)} IS NOT NULL THEN {n}"
    for n, fmt in enumerate(ALL_FORMATS, 1)
)

PAYMENTS_DATE_NORMALIZE = f"""
SELECT id, p.created_at AS created_text, {parse_timestamp("p.created_at", *ALL_FORMATS)} AS created_at,
    CASE {_DATE_FORMAT_CASES_SQL} END AS created_format, {parse_timestamp("paid_at", *ALL_FORMATS)} AS paid_at
FROM payments_raw p
"""

PAYMENTS_DEDUPLICATE = """
SELECT *, count(*) OVER (PARTITION BY id) AS n_copies FROM payments_raw WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY landed_at DESC, paid_at DESC, status DESC, created_at DESC, name DESC, company_id DESC, amount DESC) = 1
UNION ALL
SELECT *, count(*) FROM payments_raw WHERE id IS NULL GROUP BY ALL
"""

MERCHANT_NAME_REPAIR = """
WITH spellings AS (
    SELECT company_id, name, count(*) AS n_rows FROM payments_raw WHERE company_id IS NOT NULL GROUP BY ALL
), best AS (
    SELECT company_id, first(name ORDER BY n_rows DESC, name) AS canonical_name
    FROM spellings WHERE name IS NOT NULL GROUP BY ALL
)
SELECT company_id, name, canonical_name, n_rows,
    canonical_name IS NOT NULL AND name IS DISTINCT FROM canonical_name AS needs_repair
FROM spellings LEFT JOIN best USING (company_id)
"""

PAYMENTS_AMOUNT_OUTLIERS = """
SELECT id, name, amount, quantile_cont(amount, 0.25) OVER merchant AS q1,
    quantile_cont(amount, 0.75) OVER merchant AS q3
FROM payments_raw WHERE name IS NOT NULL AND isfinite(amount) WINDOW merchant AS (PARTITION BY name)
QUALIFY amount > q3 + 3 * (q3 - q1) OR amount < q1 - 3 * (q3 - q1)
"""

PAYMENTS_MONTHLY_ROLLUP = f"""
WITH {_CLEAN_CTE}
SELECT ['merchant_month', 'merchant', 'month', 'total'][grouping(name, month_start) + 1] AS grain, name, month_start,
    sum(amount) AS total_amount, coalesce(sum(amount) FILTER (status = 'paid'), 0) AS paid_amount,
    count(id) AS conteo_transacciones, avg(amount) AS promedio
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM counted)
GROUP BY CUBE (name, month_start) HAVING count(*) > 0
"""

MERCHANT_ROLLING_TOTALS = f"""
WITH {_CLEAN_CTE}
SELECT s.name, s.created_at::DATE AS created_on, any_value(s.total_amount) AS total_amount,
    sum(e.total_amount) FILTER (e.created_at > s.created_at - INTERVAL 7 DAY) AS amount_7d,
    (sum(e.conteo_transacciones) FILTER (e.created_at > s.created_at - INTERVAL 7 DAY))::BIGINT AS count_7d,
    sum(e.total_amount) AS amount_to_date
FROM summary s JOIN summary e ON e.name = s.name AND e.created_at <= s.created_at GROUP BY ALL
"""

PAYMENTS_SETTLEMENT_LAG = f"""
WITH {_CLEAN_CTE}
SELECT name, count(*) AS n_payments, count(*) FILTER (days IS NULL) AS n_unpaid,
    count(*) FILTER (days < 0) AS n_backdated, count(settled) AS n_settled, avg(settled) AS mean_days,
    list_sort(list(settled))[(9 * n_settled + 9) // 10] AS p90_days, max(settled) AS max_days
FROM (SELECT name, date_diff('day', created_at, paid_at)::INT AS days, CASE WHEN days >= 0 THEN days END AS settled
    FROM counted)
GROUP BY name
"""
