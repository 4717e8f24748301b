"""DuckDB SQL fragments shared by the plans' reference queries."""


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def spaced(text: str) -> str:
    """Return SQL that surrounds each token of ``text`` with spaces, so a phrase search is a substring search."""
    return f"(' ' || coalesce(array_to_string({words(text)}, ' '), '') || ' ')"


def holds(text: str, phrase: str) -> str:
    return f"contains({spaced(text)}, {spaced(phrase)})"


def match_key(text: str) -> str:
    return f"lower(rtrim({text}, ' '))"


def natural_sort_key_sql(text: str) -> str:
    return f"""CASE WHEN {text} = '' THEN '' ELSE array_to_string(list_transform(
        regexp_extract_all(lower({text}), '[0-9]+|[^0-9]+'),
        lambda run: CASE WHEN regexp_matches(run, '^[0-9]{{1,19}}$') THEN lpad(run, 20, '0') ELSE run END
    ), '') END"""


def postings(table: str, key: str, *columns: str) -> str:
    """Return a postings subquery with the key, ``field``, ``term``, ``occurrences`` and ``positions`` as a string."""
    tokens_sql = " UNION ALL ".join(
        f"""SELECT {key}, '{column}' AS field, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS place
            FROM (SELECT {key}, {words(column)} AS terms FROM {table})"""
        for column in columns
    )
    return f"""(
        SELECT {key}, field, term, count(*)::INT AS occurrences, string_agg(place, ',' ORDER BY place) AS positions
        FROM ({tokens_sql}) GROUP BY {key}, field, term)"""


def edited_accounts_sql(edit_filter: str = "true") -> str:
    """Return a subquery of the accounts' text columns after applying the edits that match ``edit_filter``."""
    return f"""(
        SELECT client_id, card_name, address, search_text, change_seq
        FROM (
            SELECT DISTINCT client_id, card_name, address, search_text, change_seq, change_type
            FROM account_edits WHERE {edit_filter}
            UNION ALL
            SELECT client_id, card_name, address, search_text, NULL, 'INSERT' FROM client_accounts)
        QUALIFY change_seq IS NOT DISTINCT FROM max(change_seq) OVER (PARTITION BY client_id)
            AND change_type <> 'DELETE')"""


# Orders that have an active delivery and a matching account, company, address and user, with display labels.
REPORT_CTE = """
report AS (
    SELECT *, concat(order_label, ' ', order_label, ' ', warehouse_label, ' ', order_date, ' ',
                     order_number, '  ', created_by) AS search_text
    FROM (
        SELECT o.order_id, o.company_id, o.client_id, a.card_name, o.order_ts, o.order_ts::DATE AS order_day,
               o.order_id || '?type=order' AS id,
               '# ' || o.order_id AS order_label,
               concat(c.prefix, ' - ',
                      (SELECT warehouse_code FROM warehouses WHERE warehouse_id = o.warehouse_id)
               ) AS warehouse_label,
               strftime(o.order_ts, '%d/%m/%Y') AS order_date,
               o.order_number,
               concat(a.card_code, ' - ', s.address, ' (', coalesce(s.project, 'Default'), ')') AS client_label,
               (SELECT count(*) FROM deliveries WHERE order_id = o.order_id AND state <> 3) AS delivery_count,
               u.name AS created_by,
               EXISTS (FROM deliveries WHERE order_id = o.order_id AND state NOT IN (2, 3))
                   OR o.order_ts::DATE = DATE '2025-06-30' AS is_open
        FROM sales_orders o
        JOIN client_accounts a ON a.client_id = o.client_id
        JOIN companies c ON c.company_id = a.company_id
        JOIN client_addresses s ON s.address_id = o.address_id
        JOIN portal_users u ON u.user_id = o.user_id)
    WHERE delivery_count > 0)"""

REPORT_COLUMNS = "id, order_label, warehouse_label, order_date, order_number, client_label, delivery_count, created_by"


def page_totals_sql(page: int = 1, page_size: int = 16) -> str:
    return f"""(count(*) OVER () + {page_size - 1}) // {page_size} AS total_pages, {page}::BIGINT AS page,
        {page_size}::BIGINT AS items_per_page, count(*) OVER () AS total_items"""


# CTEs for each payload's validation errors, each record's parsed fields, and the records that the sync accepts.
PAYLOAD_CTES = f"""
bodies AS (
    SELECT payload_id, sent_at,
           CASE WHEN body IS NULL THEN []::JSON[]
                WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM sync_payloads),
readable AS (
    FROM bodies WHERE len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0),
objects AS (
    SELECT payload_id, (generate_subscripts(items, 1) - 1)::INT AS record_no, unnest(items) AS item
    FROM readable),
cells AS (
    SELECT payload_id, record_no, field, json_type(item, '/' || field) AS kind, item ->> ('/' || field) AS text
    FROM (SELECT *, unnest(json_keys(item)) AS field FROM objects)),
scalars AS (
    FROM cells WHERE kind NOT IN ('OBJECT', 'ARRAY', 'NULL')),
faults AS (
    SELECT payload_id, 'bad_json' AS fault FROM bodies ANTI JOIN readable USING (payload_id)
    UNION
    SELECT payload_id, 'bad_number' FROM scalars
    WHERE field IN ('companyId', 'priceList', 'sellerId')
      AND (NOT regexp_full_match(text, '-?[0-9]+') OR try_cast(text AS INT) IS NULL)),
typed_records AS (
    SELECT payload_id, record_no, left(f['cardcode'], 60) AS card_code, left(f['cardname'], 255) AS card_name,
           left(f['name'], 255) AS name, left(f['username'], 120) AS username,
           left(f['password'], 255) AS password, f['email'] AS email, left(f['alias'], 255) AS alias,
           left(f['address'], 255) AS address, left(f['zipcode'], 15) AS zip_code, left(f['city'], 255) AS city,
           left(f['country'], 255) AS country, try_cast(f['companyId'] AS BIGINT) AS company_id,
           try_cast(f['priceList'] AS INT) AS price_list, try_cast(f['sellerId'] AS BIGINT) AS seller_id,
           left(f['warehouseCode'], 50) AS warehouse_code
    FROM objects
    LEFT JOIN (
        SELECT payload_id, record_no, map_from_entries(list((field, text))) AS f FROM scalars GROUP BY ALL
    ) USING (payload_id, record_no)
    WHERE payload_id NOT IN (SELECT payload_id FROM faults)),
records AS (
    SELECT *, {match_key("card_code")} AS card_key, {match_key("username")} AS user_key,
           company_id || ':' || {match_key("card_code")} AS account_key
    FROM typed_records),
rejections AS (
    SELECT payload_id, min(fault) AS reason
    FROM (
        FROM faults
        UNION ALL
        SELECT payload_id, 'repeated_account' FROM records GROUP BY payload_id
        HAVING count(account_key) > count(DISTINCT account_key)
        UNION ALL
        SELECT payload_id, 'repeated_user' FROM records GROUP BY payload_id
        HAVING count(user_key) > count(DISTINCT user_key))
    GROUP BY payload_id),
accepted AS (
    FROM records ANTI JOIN rejections USING (payload_id))"""


def max_id_sql(column: str, *tables: str) -> str:
    ids_sql = " UNION ALL ".join(f"SELECT {column} FROM {table}" for table in tables)
    return f"(SELECT coalesce(max({column}), 0) FROM ({ids_sql}))"


def synced_accounts(*referencing_tables: str) -> str:
    """Return CTEs for the synced accounts, with new IDs above any in ``referencing_tables``. Requires PAYLOAD_CTES."""
    return f"""
stored_accounts AS (
    SELECT * EXCLUDE (search_text), company_id || ':' || {match_key("card_code")} AS account_key
    FROM client_accounts),
first_accounts AS (
    SELECT *, client_id AS old_client_id FROM stored_accounts
    UNION ALL BY NAME
    SELECT * REPLACE (CASE WHEN seller_id >= 1 THEN seller_id END AS seller_id),
           row_number() OVER (ORDER BY payload_id, record_no)
               + {max_id_sql("client_id", "client_accounts", *referencing_tables)} AS client_id
    FROM (
        FROM accepted ANTI JOIN stored_accounts USING (account_key)
        QUALIFY account_key IS NULL OR payload_id = min(payload_id) OVER (PARTITION BY account_key))),
synced_accounts AS (
    FROM (
        FROM first_accounts
        UNION ALL BY NAME
        SELECT a.client_id, a.old_client_id, r.* REPLACE (
            a.card_code AS card_code, CASE WHEN r.seller_id >= 0 THEN r.seller_id END AS seller_id)
        FROM first_accounts a
        JOIN accepted r ON r.account_key = a.account_key AND r.payload_id IS DISTINCT FROM a.payload_id)
    QUALIFY payload_id IS NOT DISTINCT FROM max(payload_id) OVER (PARTITION BY client_id))"""
