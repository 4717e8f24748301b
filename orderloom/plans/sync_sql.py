"""DuckDB reference queries for the sync plans."""

from orderloom.plans.common_sql import (
    PAYLOAD_CTES,
    max_id_sql,
    match_key,
    synced_accounts,
)


def _synced_users_sql(*referring_tables: str) -> str:
    """Build the CTEs for each user's initial row, account link history and final synced state."""
    return f"""{synced_accounts("portal_users")},
stored_users AS (
    SELECT *, user_id AS old_user_id, {match_key("username")} AS user_key FROM portal_users),
linked_records AS (
    SELECT *, (SELECT min(client_id) FROM first_accounts WHERE account_key = r.account_key) AS client_id
    FROM accepted r),
first_users AS (
    FROM stored_users
    UNION ALL BY NAME
    SELECT name, username, password, company_id, client_id, user_key, payload_id,
           TIMESTAMP '2025-06-30 21:00:00' AS password_validity, 1 AS active, 1 AS profile_id, 1 AS user_type_id,
           row_number() OVER (ORDER BY payload_id, record_no)
               + {max_id_sql("user_id", "portal_users", *referring_tables)} AS user_id
    FROM (
        FROM linked_records ANTI JOIN stored_users USING (user_key)
        QUALIFY user_key IS NULL OR payload_id = min(payload_id) OVER (PARTITION BY user_key))),
user_history AS (
    SELECT user_id, name, client_id, coalesce(payload_id, -9223372036854775807) AS since FROM first_users
    UNION
    SELECT u.user_id, r.name, r.client_id, r.payload_id FROM first_users u JOIN linked_records r USING (user_key)),
synced_users AS (
    SELECT u.* EXCLUDE (name, client_id), h.name, h.client_id
    FROM first_users u
    JOIN (
        SELECT user_id, arg_max_null(name, since) AS name, arg_max(client_id, since) AS client_id
        FROM user_history GROUP BY user_id
    ) h USING (user_id))"""


CLIENT_SYNC = f"""
WITH {PAYLOAD_CTES}, {_synced_users_sql("user_warehouses")},
assigned AS (
    SELECT u.user_id, first(w.warehouse_id ORDER BY r.payload_id DESC, w.warehouse_id) AS warehouse_id
    FROM first_users u
    JOIN user_history h ON h.user_id = u.user_id
    JOIN first_accounts a ON a.client_id = h.client_id
    JOIN accepted r ON r.company_id = u.company_id AND r.card_key = {match_key("a.card_code")}
     AND r.payload_id >= h.since
    JOIN warehouses w ON w.company_id = a.company_id
     AND {match_key("w.warehouse_code")} = {match_key("r.warehouse_code")}
    WHERE NOT EXISTS (
        FROM user_history
        WHERE user_id = u.user_id AND client_id IS NOT NULL AND since > h.since AND since <= r.payload_id)
    GROUP BY u.user_id)
SELECT u.old_user_id, u.username, u.name, a.card_name,
       coalesce(n.warehouse_id, (SELECT min(warehouse_id) FROM user_warehouses WHERE user_id = u.user_id)
       ) AS warehouse_id
FROM synced_users u
LEFT JOIN synced_accounts a ON a.client_id = u.client_id
LEFT JOIN assigned n ON n.user_id = u.user_id"""

CLIENT_SYNC_ACCOUNTS = f"""
WITH {PAYLOAD_CTES}, {synced_accounts()}
SELECT client_id, old_client_id, company_id, card_code, card_name, email, alias, address, zip_code, city,
       country, price_list, seller_id
FROM synced_accounts"""

CLIENT_SYNC_USERS = f"""
WITH {PAYLOAD_CTES}, {_synced_users_sql()}
SELECT u.user_id, u.old_user_id, u.username, u.name, u.password, u.password_validity, u.active, u.profile_id,
       u.user_type_id, u.company_id, CASE WHEN a.client_id IS NULL THEN u.client_id END AS old_client_id,
       a.card_code AS new_card_code
FROM synced_users u LEFT JOIN synced_accounts a ON a.client_id = u.client_id AND a.old_client_id IS NULL"""

_OFFERED = f"""
offered AS (
    SELECT u.user_id, w.warehouse_id
    FROM portal_users u
    JOIN client_accounts a ON a.client_id = u.client_id
    JOIN warehouses w ON w.company_id = a.company_id
    WHERE EXISTS (
        FROM records r
        WHERE r.account_key = u.company_id || ':' || {match_key("a.card_code")}
          AND {match_key("r.warehouse_code")} = {match_key("w.warehouse_code")}))"""

OFFERED_WAREHOUSES = f"WITH {PAYLOAD_CTES}, {_OFFERED} SELECT * FROM offered"

CLIENT_SYNC_WAREHOUSES = f"""
WITH {PAYLOAD_CTES}, {_OFFERED}
SELECT user_id, CASE WHEN len(offers) = 1 THEN offers[1] ELSE warehouse_id END AS warehouse_id,
       CASE WHEN offers IS NULL THEN 'kept' WHEN len(offers) = 1 THEN 'updated' ELSE 'conflict' END AS outcome
FROM user_warehouses
LEFT JOIN (SELECT user_id, list(warehouse_id) AS offers FROM offered GROUP BY user_id) USING (user_id)
UNION ALL
SELECT user_id, warehouse_id, 'inserted' FROM offered ANTI JOIN user_warehouses USING (user_id)"""

CLIENT_SYNC_ERROR_LOG = f"""
WITH {PAYLOAD_CTES}
SELECT payload_id, reason,
       'Payload ' || payload_id || ' was rejected: ' || CASE reason
           WHEN 'bad_json' THEN 'its body is not a JSON object or an array of objects.'
           WHEN 'bad_number' THEN 'an integer field holds something other than a 32-bit whole number.'
           WHEN 'repeated_account' THEN 'two of its records have the same cardcode and companyId.'
           ELSE 'two of its records have the same username.' END AS message,
       TIMESTAMP '2025-06-30 21:00:00' AS logged_at
FROM rejections"""

CLIENT_SYNC_ROLLBACK = f"""
WITH {PAYLOAD_CTES}, {_synced_users_sql()}
SELECT 'failed' AS phase, 0::BIGINT AS payloads_applied, (SELECT count(*) FROM client_accounts) AS account_rows,
       (SELECT count(*) FROM portal_users) AS user_rows
UNION ALL
SELECT unnest(['restarted', 'repeated']),
       (SELECT count(*) FROM sync_payloads ANTI JOIN rejections USING (payload_id)),
       (SELECT count(*) FROM first_accounts), (SELECT count(*) FROM first_users)"""

CLIENT_SYNC_CALL_OUTCOMES = f"""
WITH RECURSIVE {PAYLOAD_CTES},
uses AS MATERIALIZED (
    SELECT payload_id, kind, kind || ' ' || key AS key, count(*) AS copies
    FROM (SELECT payload_id, unnest(['account', 'user']) AS kind, unnest([account_key, user_key]) AS key FROM records)
    GROUP BY ALL),
stored AS MATERIALIZED (
    SELECT 'account ' || company_id || ':' || {match_key("card_code")} AS key FROM client_accounts
    UNION
    SELECT 'user ' || {match_key("username")} FROM portal_users),
calls AS MATERIALIZED (
    SELECT payload_id, row_number() OVER (ORDER BY payload_id) AS turn, fault,
           list(struct_pack(kind, key := uses.key, copies, is_stored := stored.key IS NOT NULL)) AS keys
    FROM sync_payloads LEFT JOIN faults USING (payload_id) LEFT JOIN uses USING (payload_id)
    LEFT JOIN stored ON stored.key = uses.key
    GROUP BY payload_id, fault),
replay (turn, payload_id, outcome, new_keys, created) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::STRUCT(kind VARCHAR, copies BIGINT)[], []::VARCHAR[]
    UNION ALL
    SELECT turn, payload_id,
           CASE WHEN fault IS NOT NULL THEN 'malformed'
                ELSE coalesce(list_min(clashes) || '_conflict', 'committed') END AS verdict,
           CASE verdict WHEN 'committed' THEN [(k.kind, k.copies) FOR k IN unknown] END,
           CASE verdict WHEN 'committed' THEN created || [k.key FOR k IN unknown] ELSE created END
    FROM (
        SELECT c.turn, c.payload_id, fault, created,
               [k FOR k IN keys IF (k.is_stored OR list_contains(created, k.key)) IS NOT TRUE] AS unknown,
               [k.kind FOR k IN keys IF k.copies > 1 AND (k.is_stored OR list_contains(created, k.key))] AS clashes
        FROM replay r JOIN calls c ON c.turn = r.turn + 1))
SELECT payload_id, outcome,
       coalesce(list_sum([k.copies FOR k IN new_keys IF k.kind = 'account']), 0)::BIGINT AS accounts_inserted,
       coalesce(list_sum([k.copies FOR k IN new_keys IF k.kind = 'user']), 0)::BIGINT AS users_inserted
FROM replay WHERE turn > 0"""

CLIENT_SYNC_PREVIEW = f"""
WITH {PAYLOAD_CTES},
latest AS (
    SELECT * REPLACE (CASE WHEN seller_id >= 0 THEN seller_id END AS seller_id) FROM accepted
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY account_key))
FROM (
    SELECT a.client_id,
           unnest(['card_name', 'email', 'alias', 'address', 'zip_code', 'city', 'country', 'price_list',
                   'seller_id']) AS column_name,
           unnest([a.card_name, a.email, a.alias, a.address, a.zip_code, a.city, a.country,
                   a.price_list::VARCHAR, a.seller_id::VARCHAR]) AS old_value,
           unnest([r.card_name, r.email, r.alias, r.address, r.zip_code, r.city, r.country,
                   r.price_list::VARCHAR, r.seller_id::VARCHAR]) AS new_value,
           r.payload_id
    FROM client_accounts a JOIN latest r ON r.company_id = a.company_id AND r.card_key = {match_key("a.card_code")})
WHERE old_value IS DISTINCT FROM new_value"""

PAYLOAD_RECORDS = f"WITH {PAYLOAD_CTES} SELECT * FROM typed_records"

PAYLOAD_FIELD_DRIFT = f"""
WITH {PAYLOAD_CTES},
declared (field, width) AS (
    VALUES ('cardcode', 60), ('cardname', 255), ('name', 255), ('username', 120), ('password', 255),
           ('email', NULL), ('alias', 255), ('address', 255), ('zipcode', 15), ('city', 255), ('country', 255),
           ('companyId', NULL), ('priceList', NULL), ('sellerId', NULL), ('warehouseCode', 50)),
counted AS (
    SELECT field AS field_name, count(kind) AS present, count(*) FILTER (kind = 'NULL') AS json_nulls,
           count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested,
           count(*) FILTER (kind = 'VARCHAR' AND length(text) > width) AS cut
    FROM cells FULL JOIN declared USING (field) GROUP BY field_name)
SELECT field_name, field_name IN (SELECT field FROM declared) AS declared, present,
       (SELECT count(*) FROM objects) - present AS missing, json_nulls, nested, cut
FROM counted"""
