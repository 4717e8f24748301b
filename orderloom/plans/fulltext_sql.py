"""DuckDB reference queries for the full-text plans. They scan the text directly instead of using an index."""

from orderloom.plans.common_sql import (
    REPORT_CTE,
    edited_accounts_sql,
    holds,
    postings,
    spaced,
    words,
)


def _dictionary_sql(table: str, *columns: str) -> str:
    return f"""
SELECT field, term, count(*) AS accounts, sum(occurrences)::BIGINT AS occurrences
FROM {postings(table, "client_id", *columns)} GROUP BY field, term"""


def _column_size_sql(table: str, key: str, column: str) -> str:
    return f"""
SELECT '{table}' AS index_name, '{column}' AS field, '{key}' AS key_column,
       count(DISTINCT {key}) AS indexed_rows, count(DISTINCT term) AS terms, count(*) AS postings,
       coalesce(sum(occurrences), 0)::BIGINT AS occurrences
FROM {postings(table, key, column)}"""


FULLTEXT_BUILD = f"""
SELECT client_id, term, occurrences, positions FROM {postings("client_accounts", "client_id", "search_text")}"""

FULLTEXT_BUILD_COLUMNS = f"""
SELECT client_id, field, term, positions
FROM {postings("client_accounts", "client_id", "card_name", "address", "search_text")}"""

FULLTEXT_ADD_COLUMN = _dictionary_sql("client_accounts", "card_name", "search_text")

FULLTEXT_DROP_COLUMN = _dictionary_sql("client_accounts", "card_name", "address")

FULLTEXT_REBUILD = f"SELECT term, accounts, occurrences FROM ({_dictionary_sql(edited_accounts_sql(), 'search_text')})"

FULLTEXT_INCREMENTAL = f"""
SELECT client_id, field, term, positions
FROM {postings(edited_accounts_sql(), "client_id", "card_name", "search_text")}"""

FULLTEXT_CATALOG = " UNION ALL ".join(
    [
        _column_size_sql("client_accounts", "client_id", "card_name"),
        _column_size_sql("client_accounts", "client_id", "search_text"),
        _column_size_sql("client_addresses", "address_id", "address"),
        _column_size_sql("client_addresses", "address_id", "project"),
        _column_size_sql("portal_users", "user_id", "name"),
    ]
)

FULLTEXT_STALE_ENTRIES = f"""
SELECT client_id, term,
       CASE WHEN i.positions IS NULL THEN 'missing' WHEN c.positions IS NULL THEN 'obsolete' ELSE 'moved' END
           AS problem,
       coalesce(i.occurrences, 0) AS indexed_count, coalesce(c.occurrences, 0) AS current_count
FROM {postings("client_accounts", "client_id", "search_text")} i
FULL JOIN {postings(edited_accounts_sql(), "client_id", "search_text")} c USING (client_id, term)
WHERE i.positions IS DISTINCT FROM c.positions"""

FULLTEXT_COMPACT_CHANGES = f"""
SELECT client_id, max(change_seq) AS change_seq, arg_max(change_type, change_seq) = 'DELETE' AS deleted,
       count(DISTINCT change_seq) - 1 AS superseded,
       arg_max(CASE WHEN change_type = 'DELETE' THEN 0 ELSE len({words("search_text")}) END, change_seq)::INT
           AS word_count
FROM account_edits GROUP BY client_id"""

FULLTEXT_WORD_SEARCH = (
    f"""SELECT * FROM client_accounts WHERE {holds("search_text", "'Almacén'")}"""
)

FULLTEXT_PHRASE_SEARCH = f"""SELECT * FROM client_accounts WHERE {holds("search_text", "'entrega en muelle'")}"""

FULLTEXT_LONG_TEXT_SEARCH = f"""
WITH tokens AS (
    SELECT doc_id, unnest(terms) AS term, unnest(terms[2:]) AS next_term, generate_subscripts(terms, 1) - 1 AS place
    FROM (SELECT doc_id, {words("text")} AS terms FROM documents))
SELECT CASE WHEN term = 'thin' THEN term ELSE term || ' ' || next_term END AS search, doc_id,
       count(*)::INT AS hits, min(place)::INT AS first_position
FROM tokens WHERE search IN ('thin', 'eriner thanea', 'of the', 'de de') GROUP BY ALL"""

FULLTEXT_REQUEST_HITS = f"""
WITH texts AS MATERIALIZED (
    SELECT client_id, field, {spaced("text")} AS text
    FROM client_accounts UNPIVOT (text FOR field IN (card_name, address, search_text))),
searches AS MATERIALIZED (
    SELECT request_id, target, {spaced("search")} AS phrase FROM portal_requests WHERE target <> 'orders')
SELECT request_id, client_id,
       CASE WHEN client_id IS NOT NULL THEN 'hit'
            WHEN target NOT IN ('card_name', 'address', 'search_text') THEN 'not_indexed'
            WHEN trim(phrase) = '' THEN 'no_words'
            ELSE 'no_hit' END AS status
FROM searches LEFT JOIN texts ON field = target AND trim(phrase) <> '' AND contains(text, phrase)"""

FULLTEXT_COMBINED_SEARCH_PAGE = f"""
SELECT row_number() OVER (ORDER BY lower(card_name), client_id DESC) AS row_no, client_id, card_code, card_name,
       count(*) OVER () AS total_items, (count(*) OVER () + 15) // 16 AS total_pages
FROM client_accounts
WHERE list_has_any({words("card_name")}, ['hotel', 'posada', 'restaurante'])
  AND {holds("search_text", "'entrega'")} AND NOT {holds("search_text", "'pago a crédito'")}
QUALIFY row_no <= 16"""

FULLTEXT_PROJECT_MENTIONS = f"""
WITH texts AS MATERIALIZED (
    SELECT client_id, {spaced("search_text")} AS text FROM client_accounts),
projects AS MATERIALIZED (
    SELECT {spaced("project")} AS padded, count(*) AS addresses FROM client_addresses GROUP BY ALL)
SELECT trim(padded) AS phrase, addresses, count(client_id) AS accounts, min(client_id) AS first_client_id
FROM projects LEFT JOIN texts ON contains(text, padded) WHERE trim(padded) <> '' GROUP BY ALL"""

FULLTEXT_CLIENT_ORDERS = f"""
WITH {REPORT_CTE}
SELECT order_id, client_id, card_name, order_ts, delivery_count, count(*) OVER () AS total_items
FROM report
WHERE is_open
  AND client_id IN (SELECT client_id FROM client_accounts a WHERE {holds("a.search_text", "'pago a crédito'")})"""

FULLTEXT_ORDER_SEARCH = f"""
WITH {REPORT_CTE}
SELECT search, order_id, order_number
FROM (SELECT *, unnest(['tña d10', '06/2025 OC', 'zurvorlum']) AS search FROM report)
WHERE {holds("search_text", "search")}"""

FULLTEXT_INDEX_LIFECYCLE = f"""
WITH usable AS (
    FROM erp_extract QUALIFY count(client_id) OVER (PARTITION BY client_id) = 1),
merged AS (
    SELECT client_id, CASE WHEN u.client_id IS NULL THEN a.card_name ELSE u.card_name END AS card_name, search_text
    FROM {edited_accounts_sql()} a FULL JOIN usable u USING (client_id))
SELECT client_id, field, term, positions FROM {postings("merged", "client_id", "card_name", "search_text")}"""
