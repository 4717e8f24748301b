"""DuckDB reference queries for the merge plans."""

from orderloom.plans.common_sql import match_key, postings

_BY_ID = """
paired AS (
    SELECT a.*, (SELECT count(*) FROM erp_extract WHERE client_id = a.client_id) AS matches,
           (SELECT min(price_list) FROM erp_extract WHERE client_id = a.client_id) AS new_price_list,
           (SELECT min(card_name) FROM erp_extract WHERE client_id = a.client_id) AS new_card_name
    FROM client_accounts a),
inserted AS (
    FROM erp_extract ANTI JOIN client_accounts USING (client_id))"""

_BY_CODE = f"""
accounts AS (SELECT *, {match_key("card_code")} AS card_key FROM client_accounts),
extracted AS (SELECT *, {match_key("card_code")} AS card_key FROM erp_extract)"""

MERGE_FULL_SYNC = f"""
WITH {_BY_ID}
SELECT client_id, CASE WHEN matches = 1 THEN new_price_list ELSE price_list END AS price_list, card_name
FROM paired WHERE matches > 0
UNION ALL
SELECT client_id, price_list, card_name FROM inserted"""

MERGE_CHANGE_LOG = f"""
WITH {_BY_ID}
SELECT CASE matches WHEN 1 THEN 'UPDATE' ELSE 'DELETE' END AS merge_action, client_id,
       new_price_list AS price_list
FROM paired WHERE matches <= 1
UNION ALL
SELECT 'INSERT', client_id, price_list FROM inserted"""

MERGE_SUMMARY = f"""
SELECT count(*) > 0 AS has_changes, count(*) FILTER (merge_action = 'INSERT') AS inserted,
       count(*) FILTER (merge_action = 'UPDATE') AS updated, count(*) FILTER (merge_action = 'DELETE') AS deleted
FROM ({MERGE_CHANGE_LOG})"""

MERGE_UPSERT = f"""
WITH {_BY_CODE}
SELECT a.client_id, a.company_id, a.card_code,
       CASE count(e.card_key) WHEN 1 THEN min(e.card_name) ELSE a.card_name END AS card_name,
       CASE count(e.card_key) WHEN 1 THEN min(e.price_list) ELSE a.price_list END AS price_list,
       CASE count(e.card_key) WHEN 0 THEN 'kept' WHEN 1 THEN 'updated' ELSE 'conflict' END AS outcome
FROM accounts a LEFT JOIN extracted e ON e.company_id = a.company_id AND e.card_key = a.card_key
GROUP BY a.client_id, a.company_id, a.card_code, a.card_name, a.price_list
UNION ALL
SELECT NULL, company_id, card_code, card_name, price_list, 'inserted'
FROM extracted ANTI JOIN accounts USING (company_id, card_key)"""

MERGE_CONFLICTS = f"""
WITH {_BY_CODE}
SELECT company_id, card_key, count(*) // count(DISTINCT a.client_id) AS source_rows,
       count(DISTINCT a.client_id) AS target_rows, count(DISTINCT (e.card_name, e.price_list)) AS variants,
       min(a.client_id) AS first_client_id
FROM accounts a JOIN extracted e USING (company_id, card_key)
GROUP BY company_id, card_key HAVING source_rows > 1"""

MERGE_BY_COMPANY = """
WITH matches AS (
    SELECT company_id, true AS stored, (
        SELECT count(*) FROM erp_extract
        WHERE client_id = a.client_id AND company_id IS NOT DISTINCT FROM a.company_id) AS matches
    FROM client_accounts a
    UNION ALL
    SELECT company_id, false, (
        SELECT count(*) FROM client_accounts
        WHERE client_id = e.client_id AND company_id IS NOT DISTINCT FROM e.company_id)
    FROM erp_extract e),
judged AS (
    SELECT *, bool_or(matches > 1) OVER (PARTITION BY company_id) AS failed FROM matches)
SELECT company_id, failed, count(*) FILTER (NOT failed AND NOT stored AND matches = 0) AS inserted,
       count(*) FILTER (NOT failed AND stored AND matches = 1) AS updated,
       count(*) FILTER (NOT failed AND stored AND matches = 0) AS deleted,
       inserted + updated + deleted > 0 AS has_changes,
       count(*) FILTER (stored) + inserted - deleted AS rows_after
FROM judged GROUP BY company_id, failed"""

MERGE_RECONCILE = """
SELECT coalesce(e.client_id, a.client_id) AS client_id,
       CASE WHEN a.client_id IS NULL THEN 'source_only'
            WHEN e.client_id IS NULL THEN 'target_only'
            WHEN e.price_list IS DISTINCT FROM a.price_list OR e.card_name IS DISTINCT FROM a.card_name
                THEN 'different'
            ELSE 'same' END AS match_class,
       e.price_list AS source_price_list, a.price_list AS target_price_list,
       e.card_name AS source_card_name, a.card_name AS target_card_name
FROM erp_extract e FULL JOIN client_accounts a ON a.client_id = e.client_id"""

MERGE_ASSIGN_IDS = """
SELECT coalesce(greatest((SELECT max(client_id) FROM client_accounts), (SELECT max(client_id) FROM erp_extract)), 0)
       + row_number() OVER (
           ORDER BY company_id NULLS FIRST, card_code NULLS FIRST, card_name NULLS FIRST, price_list NULLS FIRST
       ) AS client_id,
       company_id, card_code, card_name, price_list
FROM erp_extract e WHERE e.client_id IS NULL"""

MERGE_LOOKUP_CLIENT = f"""
WITH {_BY_CODE}
SELECT company_id, card_code, client_id AS given_client_id,
       (SELECT count(*) FROM accounts WHERE company_id = e.company_id AND card_key = e.card_key) AS candidates,
       coalesce((SELECT min(client_id) FROM accounts WHERE company_id = e.company_id AND card_key = e.card_key),
                client_id) AS resolved_client_id
FROM extracted e"""

MERGE_THEN_REINDEX = f"""
WITH {_BY_ID},
merged AS (
    SELECT client_id, CASE WHEN matches = 1 THEN new_card_name ELSE card_name END AS card_name
    FROM paired WHERE matches > 0
    UNION ALL
    SELECT client_id, card_name FROM inserted QUALIFY count(client_id) OVER (PARTITION BY client_id) = 1)
SELECT client_id, term, positions FROM {postings("merged", "client_id", "card_name")}"""

UPDATE_ORDER_WAREHOUSES = """
SELECT order_id, coalesce(assigned, o.warehouse_id) AS warehouse_id,
       CASE WHEN assigned IS NOT NULL THEN o.warehouse_id END AS previous_warehouse_id,
       assigned IS NOT NULL AS updated
FROM (
    SELECT *, (SELECT min(warehouse_id) FROM user_warehouses WHERE user_id = sales_orders.user_id) AS assigned
    FROM sales_orders) o"""

DELETE_CANCELLED_DELIVERIES = "SELECT * FROM deliveries WHERE state IS DISTINCT FROM 3"

DUPLICATE_ACCOUNT_CLEANUP = f"""
WITH {_BY_CODE}
SELECT client_id, min(client_id) OVER (PARTITION BY company_id, card_key) AS survivor_id,
       (SELECT count(*) FROM portal_users WHERE client_id = a.client_id) AS users_moved,
       (SELECT count(*) FROM sales_orders WHERE client_id = a.client_id) AS orders_moved
FROM accounts a WHERE company_id IS NOT NULL AND card_key IS NOT NULL QUALIFY client_id <> survivor_id"""

DUPLICATE_ACCOUNT_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT client_id, 'key ' || company_id || ' ' || {match_key("card_code")} AS trait FROM client_accounts
    UNION
    SELECT client_id, 'mail ' || trim(piece, ' ')
    FROM (SELECT client_id, unnest(string_split(lower(email), ',')) AS piece FROM client_accounts)
    WHERE contains(piece, '@')),
links AS MATERIALIZED (
    SELECT DISTINCT a.client_id AS here, b.client_id AS there FROM traits a JOIN traits b USING (trait)),
reached (client_id, member) AS (
    SELECT client_id, client_id FROM client_accounts
    UNION
    SELECT client_id, there FROM reached JOIN links ON here = member)
SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY client_id"""
