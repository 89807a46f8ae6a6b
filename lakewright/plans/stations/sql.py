"""DuckDB SQL reference implementations of the station queries over the raw tables."""

_REQUIRED = (
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "last_reported",
)
_NUMERIC = (*_REQUIRED, "num_bikes_disabled", "num_docks_disabled")
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# DuckDB also accepts NaN and Infinity, which are not valid JSON.
_IS_JSON = r"""json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf')"""

STATE_COLUMNS = (
    "bikes_available, docks_available, total_capacity, is_renting, is_returning"
)
STATE_ORDER_DESC = ", ".join(f"{name} DESC" for name in STATE_COLUMNS.split(", "))


def _parse_integer(key: str) -> str:
    text_expr = f"(r ->> '{key}')"
    return rf"""CASE
        WHEN json_type(r, '{key}') = 'DOUBLE' THEN try_cast(trunc(try_cast({text_expr} AS DOUBLE)) AS HUGEINT)
        WHEN json_type(r, '{key}') IN {_NUMBER_TYPES} OR regexp_full_match({text_expr}, '\d+')
            THEN try_cast({text_expr} AS HUGEINT)
    END AS {key}"""


def _when_invalid(key: str) -> str:
    if key == "last_reported":
        return f"WHEN json_type(r, '{key}') NOT IN {_NUMBER_TYPES} THEN '{key}'"
    return f"WHEN json_exists(r, '{key}') AND NOT coalesce(abs({key}) < {10**18}, false) THEN '{key}'"


def _parse_flag(key: str) -> str:
    return f"""CASE WHEN json_type(r, '{key}') IN {_NUMBER_TYPES} THEN try_cast(r ->> '{key}' AS DOUBLE) <> 0
        ELSE coalesce((r -> '{key}')::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}'), false) END AS {key}"""


def _epoch_to_timestamp(epoch_expr: str) -> str:
    return f"""CASE WHEN {epoch_expr} BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(({epoch_expr})::BIGINT * 1000000) END"""


def history_columns(timestamp_col: str) -> str:
    return f"""station_id, {STATE_COLUMNS}, strftime({timestamp_col}, '%Y-%m-%d %H:%M:%S') AS last_reported_at,
        {timestamp_col}::DATE AS fecha_reporte"""


RECORDS = f"""
envelopes AS (
    SELECT *, CASE WHEN {_IS_JSON} THEN body END AS document,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed' WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.data.stations') = 'ARRAY' THEN 'ok' ELSE 'no_stations' END AS envelope
    FROM station_responses
), elements AS (
    SELECT response_id, polled_at, unnest(stations) AS r, (generate_subscripts(stations, 1) - 1)::INT AS ordinal
    FROM (SELECT *, json_extract(document, '$.data.stations[*]') AS stations FROM envelopes WHERE envelope = 'ok')
), judged AS (
    SELECT *, CASE {" ".join(f"WHEN NOT json_exists(r, '{key}') THEN '{key}'" for key in _REQUIRED)} END AS missing,
        CASE {" ".join(map(_when_invalid, _NUMERIC))} END AS unusable,
        CASE WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'not_object' WHEN missing IS NOT NULL THEN 'missing_key'
            WHEN unusable IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'bad_value' THEN 'rejected' ELSE 'dropped' END AS verdict,
        {_epoch_to_timestamp("last_reported")} AS reported_at
    FROM (SELECT *, {", ".join(map(_parse_integer, _NUMERIC))} FROM elements)
), kept AS (
    SELECT response_id, polled_at, last_reported, reported_at, station_id::BIGINT AS station_id,
        num_bikes_available::BIGINT AS bikes_available, num_docks_available::BIGINT AS docks_available,
        (num_bikes_available + num_docks_available + coalesce(num_bikes_disabled, 0)
            + coalesce(num_docks_disabled, 0))::BIGINT AS total_capacity,
        {_parse_flag("is_renting")}, {_parse_flag("is_returning")}
    FROM judged WHERE verdict = 'kept'
)"""

_REPORTS = f"""{RECORDS},
reports AS (
    SELECT station_id, reported_at, {STATE_COLUMNS}, reported_at::DATE AS fecha_reporte,
        count(*) OVER (PARTITION BY station_id, reported_at) AS n_copies
    FROM kept WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, reported_at ORDER BY {STATE_ORDER_DESC}) = 1
), chained AS (
    SELECT *, lead(reported_at) OVER station AS next_at, lag(reported_at) OVER station AS previous_at,
        bikes_available - lag(bikes_available) OVER station AS change,
        CASE WHEN NOT is_renting THEN 'closed' WHEN bikes_available <= 0 THEN 'empty'
            WHEN docks_available <= 0 THEN 'full' END AS outage_kind
    FROM reports WINDOW station AS (PARTITION BY station_id ORDER BY reported_at)
)"""

STATION_FEED_FETCH = f"""
WITH requests AS (
    SELECT *, (row_number() OVER poll)::INT AS attempts,
        CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
            WHEN {_IS_JSON} THEN 'ok' ELSE 'bad_json' END AS outcome
    FROM station_responses WINDOW poll AS (PARTITION BY url, polled_at ORDER BY response_id)
)
SELECT url, polled_at, attempts, outcome, response_id, http_status, if(outcome = 'ok', strlen(body), NULL) AS body_bytes
FROM requests WHERE attempts <= 2
QUALIFY row_number() OVER (PARTITION BY url, polled_at
    ORDER BY (attempts = 1 AND outcome = 'ok') DESC, attempts DESC) = 1
"""

STATION_STATUS_LOAD = (
    f"WITH {RECORDS} SELECT {history_columns('reported_at')} FROM kept"
)

STATION_FEED_AUDIT = f"""
WITH {RECORDS}
SELECT response_id, envelope, count(verdict) AS n_records, count(*) FILTER (verdict = 'kept') AS n_kept,
    count(*) FILTER (verdict = 'dropped') AS n_dropped, count(*) FILTER (verdict = 'rejected') AS n_rejected,
    count(*) FILTER (verdict = 'kept' AND reported_at IS NULL) AS n_undated
FROM envelopes LEFT JOIN judged USING (response_id) GROUP BY ALL
"""

STATION_FEED_HEALTH = f"""
WITH {RECORDS}
SELECT url, polled_at::DATE AS polled_on, count(DISTINCT response_id) AS n_requests,
    count(DISTINCT response_id) FILTER (envelope = 'failed') AS n_failed,
    count(DISTINCT response_id) FILTER (envelope NOT IN ('failed', 'ok')) AS n_unusable,
    count(verdict) AS n_records, count(reason) AS n_faulty,
    count(*) FILTER (verdict = 'kept' AND reported_at BETWEEN polled_at - INTERVAL 2 HOUR AND polled_at)
        / nullif(n_records, 0) AS live_share
FROM envelopes LEFT JOIN judged USING (response_id, polled_at) GROUP BY url, polled_on
"""

STATION_RECORD_QUARANTINE = f"""
WITH {RECORDS}
SELECT response_id, ordinal, verdict, reason,
    if(reason = 'not_object', NULL, coalesce(missing, unusable)) AS field_name,
    coalesce(r::VARCHAR, 'null') AS record_json
FROM judged WHERE verdict <> 'kept'
"""

STATION_FEED_FIELD_CENSUS = f"""
WITH {RECORDS}, objects AS (
    SELECT polled_at::DATE AS polled_on, r, count(*) OVER (PARTITION BY polled_at::DATE) AS n_objects
    FROM elements WHERE json_type(r) = 'OBJECT'
), fields AS (
    SELECT polled_on, n_objects, unnest(json_keys(r)) AS field_name, unnest(json_type(r, '$.*')) AS type FROM objects
)
SELECT polled_on, field_name,
    CASE WHEN type IN {_NUMBER_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    count(*) AS n_records, count(*) / any_value(n_objects) AS rate
FROM fields GROUP BY ALL
"""

STATION_HISTORY_PUBLISH = f"""
WITH {RECORDS}
SELECT reported_at::DATE AS fecha_reporte, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
    count(DISTINCT run) AS n_files
FROM (SELECT *, unnest(if(polled_at < '2024-03-01', [1], [2, 3])) AS run FROM kept) GROUP BY ALL
"""

STATION_HISTORY_COMPACT = f"WITH {_REPORTS} FROM reports"

STATION_HISTORY_BACKFILL = f"""
WITH {RECORDS}
SELECT {history_columns("local_at")} FROM (SELECT *, {_epoch_to_timestamp("last_reported - 6 * 3600")} AS local_at FROM kept)
WHERE polled_at < '2024-03-01' OR fecha_reporte BETWEEN '2024-02-29' AND '2024-03-01'
"""

STATION_DAILY_SERVICE = f"""
WITH {_REPORTS}, pieces AS (
    SELECT *, date_diff('second', greatest(reported_at, service_date),
        least(next_at, reported_at + INTERVAL 4 HOUR, service_date + 1)) AS seconds
    FROM (SELECT *, unnest([fecha_reporte, fecha_reporte + 1]) AS service_date FROM chained WHERE next_at IS NOT NULL)
)
SELECT station_id, service_date, sum(seconds)::BIGINT AS seconds_observed,
    sum(if(is_renting, 0, seconds))::BIGINT AS seconds_closed,
    sum(if(bikes_available <= 0, seconds, 0))::BIGINT AS seconds_empty,
    sum(if(docks_available <= 0, seconds, 0))::BIGINT AS seconds_full,
    sum(bikes_available::HUGEINT * seconds) / sum(seconds) AS mean_bikes
FROM pieces WHERE seconds > 0 GROUP BY ALL
"""

STATION_OUTAGE_EPISODES = f"""
WITH {_REPORTS}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reported_at)
        - row_number() OVER (PARTITION BY station_id, outage_kind ORDER BY reported_at) AS island
    FROM chained
)
SELECT station_id, min(reported_at) AS started_at, outage_kind, last(next_at ORDER BY reported_at) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds, count(*) AS n_reports
FROM islands WHERE outage_kind IS NOT NULL GROUP BY station_id, outage_kind, island
"""

STATION_BIKE_FLOWS = f"""
WITH {_REPORTS}
SELECT station_id, fecha_reporte, count(*) AS n_steps, sum(if(change < 0, -change, 0))::BIGINT AS bikes_taken,
    sum(if(change > 0, change, 0))::BIGINT AS bikes_returned, sum(change)::BIGINT AS net_change
FROM chained WHERE reported_at <= previous_at + INTERVAL 4 HOUR GROUP BY ALL
"""

STATION_NETWORK_HOURLY = f"""
WITH {_REPORTS}
SELECT as_of, count(*) AS n_stations, sum(h.bikes_available)::BIGINT AS bikes_available,
    sum(docks_available)::BIGINT AS docks_available, sum(total_capacity)::BIGINT AS total_capacity,
    count(*) FILTER (is_renting) AS n_renting, count(*) FILTER (h.bikes_available <= 0) AS n_empty
FROM (SELECT *, date_trunc('hour', reported_at) + to_hours(unnest(range(5))) AS as_of FROM chained) h
WHERE as_of >= reported_at AND as_of < least(next_at, reported_at + INTERVAL 4 HOUR) GROUP BY as_of
"""

_BLOCK_MEANS = ", ".join(
    f"coalesce(avg(fill) FILTER (hour(reported_at) // 4 = {n}), avg(fill))"
    for n in range(6)
)

# Feature vectors for station clustering. The cluster assignments have no exact SQL equivalent.
FILL_PROFILES = f"""
WITH {_REPORTS}
SELECT station_id, [{_BLOCK_MEANS}] AS fill_profile
FROM (SELECT *, bikes_available / total_capacity AS fill FROM reports WHERE total_capacity > 0) GROUP BY station_id
"""
