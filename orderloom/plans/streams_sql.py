"""DuckDB reference queries for the final state of the streaming plans, computed over the full input in one batch."""

from orderloom.plans.common_sql import (
    PAYLOAD_CTES,
    REPORT_CTE,
    edited_accounts_sql,
    match_key,
    postings,
    spaced,
    synced_accounts,
)

STREAM_FULLTEXT_INDEX = f"""
SELECT client_id, term, positions FROM {postings(edited_accounts_sql(), "client_id", "search_text")}"""

STREAM_ACCOUNT_TABLE = f"SELECT * FROM {edited_accounts_sql()}"

STREAM_SEARCH_ALERTS = f"""
WITH texts AS MATERIALIZED (
    SELECT change_seq, client_id, changed_at, field, {spaced("text")} AS text
    FROM account_edits UNPIVOT (text FOR field IN (card_name, address, search_text))
    WHERE change_type <> 'DELETE'),
searches AS MATERIALIZED (
    SELECT request_id, target, {spaced("search")} AS phrase FROM portal_requests)
SELECT DISTINCT request_id, change_seq, client_id, changed_at
FROM searches JOIN texts ON field = target AND trim(phrase) <> '' AND contains(text, phrase)"""

STREAM_CLIENT_SYNC = f"""
WITH {PAYLOAD_CTES}, {synced_accounts()}
SELECT old_client_id, company_id, card_code, card_name, price_list, seller_id, payload_id AS last_payload_id
FROM synced_accounts"""

CLIENT_SYNC_LATE_PAYLOADS = f"""
WITH {PAYLOAD_CTES},
applied AS (
    SELECT *, row_number() OVER own_key AS nth, count(*) OVER whole AS sent,
           first(card_code) OVER own_key AS first_card_code, max(payload_id) OVER whole AS highest_payload_id
    FROM (SELECT * REPLACE (coalesce(account_key, payload_id || '/' || record_no) AS account_key) FROM accepted)
    JOIN (SELECT payload_id, min(arrived_at) AS arrived_at FROM payload_arrivals GROUP BY ALL) USING (payload_id)
    WINDOW whole AS (PARTITION BY account_key), own_key AS (PARTITION BY account_key ORDER BY arrived_at, payload_id)
    QUALIFY nth = sent)
SELECT a.client_id AS old_client_id, coalesce(a.company_id, r.company_id) AS company_id,
       coalesce(a.card_code, first_card_code) AS card_code,
       if(sent IS NULL, a.card_name, r.card_name) AS card_name,
       if(sent IS NULL, a.price_list, r.price_list) AS price_list,
       CASE WHEN sent IS NULL THEN a.seller_id
            WHEN r.seller_id >= if(a.client_id IS NULL AND sent = 1, 1, 0) THEN r.seller_id END AS seller_id,
       payload_id AS last_payload_id, highest_payload_id
FROM client_accounts a FULL JOIN applied r ON r.account_key = a.company_id || ':' || {match_key("a.card_code")}"""

STREAM_PAYLOAD_INTAKE = f"""
WITH {PAYLOAD_CTES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS payloads, count(fault) AS malformed,
       sum(CASE WHEN fault IS NULL THEN len(items) ELSE 0 END)::BIGINT AS records
FROM bodies LEFT JOIN faults USING (payload_id) GROUP BY hour_start"""

STREAM_OPEN_ORDERS = f"""
WITH {REPORT_CTE}
SELECT order_id, card_code, created_by, delivery_count
FROM report JOIN client_accounts USING (client_id) WHERE is_open"""
