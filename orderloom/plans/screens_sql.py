"""DuckDB reference queries for the views in ``screens``."""

from orderloom.plans.common_sql import (
    REPORT_CTE,
    match_key,
    natural_sort_key_sql,
    page_totals_sql,
)

STORED_ORDERS = "SELECT * FROM sales_orders"

LIVE_DELIVERY_COUNTS = """
SELECT order_id, count(*) FILTER (state <> 3) AS delivery_count,
       count(*) FILTER (state NOT IN (2, 3)) > 0 AS under_way
FROM deliveries WHERE order_id IS NOT NULL GROUP BY order_id HAVING delivery_count > 0"""

OPEN_ORDERS_AS_SHOWN = f"""
WITH {REPORT_CTE}
SELECT id, order_label AS "N° Pedido", warehouse_label AS "Almacén", order_date AS "Fecha",
       order_number AS "Número de orden", client_label AS "Cliente", delivery_count AS "N° Entregas",
       created_by AS "Creado por"
FROM report WHERE is_open"""

ORDER_SEARCH_TEXTS = f"WITH {REPORT_CTE} SELECT order_id, lower(search_text) AS search_text FROM report WHERE is_open"

_STAGED = f"""{REPORT_CTE},
staged AS (
    FROM report
    WHERE is_open AND greatest(length(order_label), length(warehouse_label)) <= 20
      AND coalesce(length(order_number), 0) <= 100 AND greatest(length(client_label), length(created_by)) <= 255)"""

STAGED_REPORT = f"""
WITH {_STAGED}
SELECT id, order_label, warehouse_label, order_date, order_number, client_label,
       delivery_count::INT AS delivery_count, created_by, NULL::VARCHAR AS search_index
FROM staged"""

STAGED_REPORT_NEWEST_FIRST = f"""
WITH {_STAGED}
SELECT row_number() OVER (ORDER BY order_id DESC) AS row_no, id, order_date, {page_totals_sql(page=2)}
FROM staged QUALIFY row_no BETWEEN 17 AND 32"""

STAGED_REPORT_BY_DATE = f"""
WITH {_STAGED}
SELECT row_number() OVER (ORDER BY order_day NULLS FIRST, order_id DESC) AS row_no, id, order_date FROM staged"""

ACCOUNTS_BY_ADDRESS = f"""
SELECT row_number() OVER (ORDER BY {natural_sort_key_sql("address")} DESC NULLS LAST, client_id) AS row_no,
       client_id, address, {page_totals_sql()}
FROM client_accounts"""

ACCOUNT_WILDCARD_SEARCH = """
SELECT client_id, card_name, address, count(*) OVER () AS total_items
FROM client_accounts WHERE lower(concat(card_name, ' ', address)) GLOB '*hotel* av*[1-9][0-9][0-9]*'"""

ACCOUNT_KEYS = f"""
SELECT client_id, concat(card_code, ' - ', coalesce(alias, card_name)) AS account_label,
       regexp_extract_all(email, '^[^,@]*@([^,]*)', 1)[1] AS mail_domain,
       {match_key("card_code")} AS match_key, {natural_sort_key_sql("card_code")} AS sort_key
FROM client_accounts"""

PASSWORD_AGES = """
SELECT user_id, strftime(password_validity, '%d/%m/%Y') AS valid_since,
       password_validity + INTERVAL 5 HOUR AS valid_since_utc,
       (DATE '2025-06-30' - password_validity::DATE)::INT AS age_days
FROM portal_users"""
