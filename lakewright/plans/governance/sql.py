"""DuckDB reference SQL that computes the expected results of the masking queries from the raw tables.

Tokens depend on the secret, so these queries return the untokenized value in each token column.
"""

from lakewright.plans.customers.sql import CRM_CTE


def _mask_digits_sql(column: str) -> str:
    def count_digits_sql(expr: str) -> str:
        return f"length(regexp_replace({expr}, '[^0-9]', '', 'g'))"

    return f"""array_to_string([
        if({column}[n] BETWEEN '0' AND '9' AND ({count_digits_sql(column)} <= 4 OR {count_digits_sql(f"{column}[n:]")} > 4), '*', {column}[n])
        FOR n IN range(1, length({column}) + 2)], '')"""


CRM_VIEWS_UNTOKENIZED = f"""
WITH {CRM_CTE}, emails AS (SELECT *, nullif(lower(trim(email, ' ')), '') AS email_token FROM crm)
SELECT 'operations' AS user_group, crm_id, full_name, email_token, {_mask_digits_sql("phone")} AS phone, address,
    {_mask_digits_sql("social_id")} AS social_id, city, segment
FROM emails
UNION ALL SELECT 'data_science', crm_id, NULL, email_token, NULL, NULL, NULL, city, segment FROM emails
"""

INSTRUMENTS_UNTOKENIZED = f"""
SELECT source, source_id, {_mask_digits_sql("digits")} AS masked_number, digits AS number_token
FROM (
    SELECT *, nullif(regexp_replace(number, '[^0-9]', '', 'g'), '') AS digits FROM (
        SELECT 'f2' AS source, customer_id::VARCHAR AS source_id, card_number AS number FROM f2_customers
        UNION ALL SELECT 'f3', account_code, bank_account FROM f3_accounts
    )
)
"""
