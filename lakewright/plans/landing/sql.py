"""DuckDB reference SQL for the expected results of the landing zone queries, computed from the raw tables."""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Strings that pandas treats as missing values by default.
_NULL_MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

CSV_LINES_CTE = rf"""
csv_files AS (
    SELECT object_key, landed_at, regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM landing_objects WHERE object_key LIKE '%.csv' AND body <> ''
), csv_lines AS (
    SELECT *,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts,
        [CASE WHEN t NOT IN {_NULL_MARKERS_SQL} THEN t END FOR t IN texts] AS fields
    FROM (SELECT object_key, landed_at, lines[1] AS header, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no FROM csv_files)
    WHERE line_no = 1 OR line <> ''
)"""

_COLUMN_PROFILES_CTE = rf"""{CSV_LINES_CTE},
cells AS (
    SELECT h.*, d.fields[h.ordinal + 1] AS cell,
        CASE WHEN regexp_full_match(cell, '{DECIMAL_PATTERN}') THEN try_cast(cell AS DOUBLE) END AS number
    FROM (SELECT object_key, landed_at, len(texts)::INT AS n_columns, unnest(texts) AS column_name,
        (generate_subscripts(texts, 1) - 1)::INT AS ordinal FROM csv_lines WHERE line_no = 1) h
    JOIN csv_lines d ON d.object_key = h.object_key AND d.line_no > 1 AND len(d.fields) <= h.n_columns
), typed AS (
    SELECT object_key, landed_at, ordinal, column_name, n_columns, count(*) AS n_rows, count(cell) AS n_filled,
        CASE
            WHEN count(*) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
            WHEN count(cell) = count(number) THEN 'double'
            WHEN count(*) = count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type
    FROM cells GROUP BY ALL
)"""

LANDING_INVENTORY = """
SELECT object_key, regexp_extract(object_key, '^(.*)/', 1) AS folder, landed_at, strlen(body) AS size_bytes,
    CASE WHEN body <> ''
        THEN nullif(first(object_key) OVER (PARTITION BY body ORDER BY landed_at, object_key), object_key)
    END AS copy_of
FROM landing_objects
"""

LANDING_TYPE_INFERENCE = f"WITH {_COLUMN_PROFILES_CTE} SELECT object_key, ordinal, column_name, inferred_type FROM typed"

LANDING_PROFILE_REPORT = f"""
WITH {_COLUMN_PROFILES_CTE}, statistics AS (
    SELECT object_key, ordinal, avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value,
        quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
        quantile_cont(number, 0.75) AS q3, max(number) AS max_value
    FROM cells JOIN typed USING (object_key, ordinal) WHERE inferred_type IN ('bigint', 'double') GROUP BY ALL
)
SELECT object_key, ordinal, column_name, inferred_type, n_rows, n_columns, n_filled, n_rows - n_filled AS n_null,
    mean, std, min_value, q1, median, q3, max_value
FROM typed LEFT JOIN statistics USING (object_key, ordinal)
"""

LANDING_SCHEMA_DRIFT = f"""
WITH {_COLUMN_PROFILES_CTE}, named AS (
    SELECT object_key, column_name, arg_min(inferred_type, ordinal) AS type FROM typed GROUP BY ALL
), pairs AS (
    SELECT object_key, lag(object_key) OVER (
        PARTITION BY regexp_extract(object_key, '^(.*)/', 1) ORDER BY landed_at, object_key) AS previous_key
    FROM (SELECT DISTINCT object_key, landed_at FROM typed) QUALIFY previous_key IS NOT NULL
), old AS (
    SELECT p.*, column_name, type AS old_type FROM pairs p JOIN named n ON n.object_key = p.previous_key
), new AS (
    SELECT p.*, column_name, type AS new_type FROM pairs p JOIN named USING (object_key)
)
SELECT object_key, column_name, previous_key,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
    old_type, new_type
FROM old FULL JOIN new USING (object_key, previous_key, column_name) WHERE old_type IS DISTINCT FROM new_type
"""
