"""DuckDB reference SQL that computes the expected results of the customer queries from the raw tables."""

from lakewright.functions.sql import ALL_FORMATS, folded, parse_timestamp, extract_words

CRM_CTE = """
crm AS (
    SELECT *, min(updated_at) OVER (PARTITION BY crm_id) AS created_at FROM crm_events
    QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY updated_at DESC NULLS LAST, event_id DESC) = 1
        AND is_deleted IS NOT TRUE
)"""

_CONTACTS_CTE = f"""{CRM_CTE},
contacts AS (
    SELECT source || ':' || id AS record_key, source,
        nullif(array_to_string(list_sort({extract_words("name")}), ' '), '') AS name_key, {folded("address")} AS address_key,
        CASE WHEN regexp_full_match(trim(email, ' '), '[^@]+@[^@]+') THEN lower(trim(email, ' ')) END AS email_key,
        nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '.{{10}}$'), '') AS phone_key
    FROM (
        SELECT 'f1' AS source, crm_id AS id, full_name AS name, email, phone, address FROM crm
        UNION ALL SELECT 'f2', customer_id::VARCHAR, concat_ws(' ', first_name, last_name), email, phone, address
        FROM f2_customers WHERE is_deleted IS NOT TRUE
        UNION ALL SELECT 'f3', account_code, holder, contact.email, contact.phone, contact.address
        FROM f3_accounts WHERE deleted_at IS NULL
    )
)"""

# Must be preceded by WITH RECURSIVE.
RESOLVED_CUSTOMERS_CTE = f"""{_CONTACTS_CTE},
held AS (
    SELECT * FROM (
        SELECT record_key, unnest([1, 2, 3]) AS rule,
            unnest([email_key, phone_key, name_key || '/' || address_key]) AS value
        FROM contacts
    ) WHERE value IS NOT NULL QUALIFY count(*) OVER (PARTITION BY rule, value) <= 20
), links AS MATERIALIZED (
    SELECT a.record_key AS a, b.record_key AS b, min(rule) AS rule
    FROM held a JOIN held b USING (rule, value) GROUP BY ALL
), reach (record_key, origin) AS (
    SELECT record_key, record_key FROM contacts
    UNION SELECT b, origin FROM reach JOIN links ON a = record_key AND b > origin
), resolved AS MATERIALIZED (
    SELECT record_key, min(origin) AS customer_unified_id FROM reach GROUP BY ALL
), members AS (
    SELECT record_key, customer_unified_id, source, name_key, address_key, segment, city,
        CASE WHEN email_key IN (SELECT value FROM held WHERE rule = 1) THEN email_key END AS email_key,
        CASE WHEN phone_key IN (SELECT value FROM held WHERE rule = 2) THEN phone_key END AS phone_key
    FROM resolved JOIN contacts USING (record_key) LEFT JOIN crm ON record_key = 'f1:' || crm_id
), golden AS (
    SELECT customer_unified_id, list(record_key ORDER BY record_key) AS record_keys,
        count(DISTINCT source)::INT AS n_sources,
        arg_min(name_key, record_key) AS name_key, arg_min(address_key, record_key) AS address_key,
        arg_min(email_key, record_key) AS email_key, arg_min(phone_key, record_key) AS phone_key,
        arg_min(segment, record_key) AS segment, arg_min(city, record_key) AS city
    FROM members GROUP BY ALL
)"""

CRM_CURRENT_CUSTOMERS = f"""
WITH {CRM_CTE}
SELECT crm_id, created_at, updated_at, full_name, email, phone, address, city,
    {parse_timestamp("birth_date", *ALL_FORMATS)}::DATE AS birth_date, gender, segment
FROM crm
"""

CRM_SEGMENT_HISTORY = """
WITH states AS (
    SELECT crm_id, updated_at, segment, city, if(is_deleted, 'deleted', to_json([segment, city])::VARCHAR) AS state
    FROM crm_events WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crm_id, updated_at ORDER BY event_id DESC) = 1
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY crm_id ORDER BY updated_at)
)
SELECT crm_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY crm_id ORDER BY updated_at) AS valid_to,
    segment, city, valid_to IS NULL AS is_current
FROM starts QUALIFY state <> 'deleted'
"""

CONTACTS_NORMALIZE = f"WITH {_CONTACTS_CTE} FROM contacts"

CUSTOMER_RESOLVE = f"""
WITH RECURSIVE {RESOLVED_CUSTOMERS_CTE}
SELECT record_key, source, customer_unified_id, count(*) OVER (PARTITION BY customer_unified_id) AS n_records
FROM resolved JOIN contacts USING (record_key)
"""

CUSTOMER_RESOLVE_INCREMENTAL = f"""
SELECT record_key, old.customer_unified_id AS old_unified_id, new.customer_unified_id AS new_unified_id,
    CASE WHEN old_unified_id IS NULL THEN 'added' WHEN new_unified_id IS NULL THEN 'removed'
        WHEN old_unified_id = new_unified_id THEN 'same' ELSE 'moved' END AS change_kind
FROM ({CUSTOMER_RESOLVE.replace("FROM crm_events", "FROM crm_events WHERE received_at < '2024-06-01'")}) old
FULL JOIN ({CUSTOMER_RESOLVE}) new USING (record_key)
"""

CUSTOMER_GOLDEN_RECORD = f"WITH RECURSIVE {RESOLVED_CUSTOMERS_CTE} FROM golden"

CUSTOMER_LINK_PATHS = f"""
WITH RECURSIVE {RESOLVED_CUSTOMERS_CTE}, walks (record_key, hops, longest) AS (
    SELECT customer_unified_id, 0, count(*) - 1 FROM resolved GROUP BY ALL
    UNION SELECT b, hops + 1, longest FROM walks JOIN links ON a = record_key AND a <> b WHERE hops < longest
), distances AS (
    SELECT record_key, min(hops) AS hops FROM walks GROUP BY ALL
), ways AS (
    SELECT b AS record_key, hops + 1 AS hops, min(a) AS via_record,
        ['email', 'phone', 'name_address'][arg_min(rule, a)] AS via_rule
    FROM links JOIN distances ON record_key = a GROUP BY ALL
)
SELECT record_key, customer_unified_id, hops, via_record, via_rule
FROM resolved JOIN distances USING (record_key) LEFT JOIN ways USING (record_key, hops)
"""

# DuckDB computes edit distance over bytes, so first map each pair's characters to single-byte characters.
CUSTOMER_FUZZY_CANDIDATES = f"""
WITH {_CONTACTS_CTE}, residents AS (
    FROM contacts WHERE name_key IS NOT NULL AND address_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY address_key) <= 20
), pairs AS (
    SELECT a.record_key AS left_key, b.record_key AS right_key, address_key, a.name_key AS x, b.name_key AS y,
        array_to_string(list_distinct(regexp_extract_all(x || y, '.')), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM residents a JOIN residents b USING (address_key) WHERE a.record_key < b.record_key
)
SELECT left_key, right_key, address_key,
    levenshtein(translate(x, used, bytes), translate(y, used, bytes))::INT AS name_distance
FROM pairs WHERE name_distance IN (1, 2)
"""

# Email-equality baseline that the match model must outperform, alongside the manual review labels.
EQUAL_EMAIL_VERDICTS = """
WITH latest AS (
    SELECT crm_id, first(email ORDER BY updated_at DESC NULLS LAST, event_id DESC) AS email FROM crm_events GROUP BY ALL
)
SELECT review_id, is_match,
    coalesce(lower(trim(c.email)) = lower(trim(f.email)) AND contains(c.email, '@'), false) AS same_email
FROM match_reviews LEFT JOIN latest c USING (crm_id) LEFT JOIN f2_customers f USING (customer_id)
"""
