"""DuckDB reference queries for the order report plans."""

from orderloom.plans.common_sql import (
    REPORT_CTE,
    REPORT_COLUMNS,
    natural_sort_key_sql,
    page_totals_sql,
)

ORDER_LISTING = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY order_id DESC) AS row_no, {REPORT_COLUMNS}, {page_totals_sql()}
FROM report WHERE is_open QUALIFY row_no <= 16"""

ORDER_LISTING_BY_DATE = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY order_day, order_id DESC) AS row_no, order_id, order_date, delivery_count,
       count(*) OVER () AS total_items, (count(*) OVER () + 49) // 50 AS total_pages
FROM report WHERE company_id = 1 AND order_day BETWEEN '2024-03-15' AND '2025-02-14'
QUALIFY row_no BETWEEN 101 AND 150"""

ORDER_LISTING_SEARCH = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY order_id DESC) AS row_no, order_id, order_number, created_by,
       count(*) OVER () AS total_items
FROM report WHERE is_open AND regexp_matches(lower(search_text), '(?s)zvl - n.v.*/0[1-6]/202[^4] oc')"""

ORDER_LISTING_NATURAL_SORT = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY {natural_sort_key_sql("order_number")} NULLS FIRST, order_id DESC) AS row_no,
       order_id, order_number
FROM report WHERE order_day BETWEEN '2024-01-01' AND '2025-06-30'"""

ORDER_LISTING_DEEP_PAGE = f"""
WITH {REPORT_CTE},
sorted AS (
    SELECT row_number() OVER (ORDER BY {natural_sort_key_sql("client_label")} DESC, order_id DESC) AS row_no,
           order_id, client_label, (count(*) OVER () + 99) // 100 AS total_pages, count(*) OVER () AS total_items
    FROM report WHERE is_open)
SELECT row_no, order_id, client_label, (total_pages + 1) // 2 AS page, total_pages, total_items
FROM sorted WHERE (row_no + 99) // 100 = page"""

ORDER_LISTING_EXPORT = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY order_id DESC) AS row_no, {REPORT_COLUMNS}, {page_totals_sql()}
FROM report WHERE order_day BETWEEN '2024-01-01' AND '2025-03-31'"""

ORDER_LISTING_PREPARED = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY delivery_count DESC, order_id DESC) AS row_no, {REPORT_COLUMNS},
       {page_totals_sql()}
FROM report WHERE order_day BETWEEN '2025-06-01' AND '2025-06-30' QUALIFY row_no <= 16"""

# CTEs for the saved report requests (search patterns converted to regexes) and the orders matching each request.
_CALLS = r"""
calls AS (
    SELECT *, (lower(direction) IN ('asc', 'desc') AND page >= 1 AND items_per_page >= 1) IS NOT TRUE AS refused,
           '(?s)' || array_to_string(list_transform(
               regexp_extract_all(lower(search), '(?s)\[[^\]]*\]?|.'),
               lambda piece: CASE WHEN piece = '%' THEN '.*'
                                  WHEN piece = '_' THEN '.'
                                  WHEN piece[1] <> '[' THEN regexp_escape(piece)
                                  WHEN piece IN ('[]', '[^]') OR piece[-1] <> ']' THEN '[^\s\S]'
                                  ELSE replace(piece, '\', '\\') END), '') AS regex
    FROM portal_requests WHERE target = 'orders'),
listed AS (
    SELECT c.request_id, lower(c.order_by) AS order_by, lower(c.direction) AS direction, r.*
    FROM calls c
    JOIN report r ON (coalesce(c.company_id, 0) = 0 OR c.company_id = r.company_id)
     AND CASE WHEN c.date_from IS NULL OR c.date_to IS NULL THEN r.is_open
              ELSE r.order_day BETWEEN c.date_from AND c.date_to END
    WHERE NOT c.refused
      AND CASE WHEN coalesce(trim(c.search, ' '), '') = '' THEN true
               ELSE regexp_matches(lower(r.search_text), c.regex) END)"""

ORDER_LISTING_REQUEST_TOTALS = f"""
WITH {REPORT_CTE}, {_CALLS}
SELECT request_id, refused, CASE WHEN NOT refused THEN count(order_id) END AS total_items,
       ceil(total_items / items_per_page)::BIGINT AS total_pages
FROM calls LEFT JOIN listed USING (request_id) GROUP BY request_id, refused, items_per_page"""

ORDER_LISTING_REQUEST_PAGES = f"""
WITH {REPORT_CTE}, {_CALLS},
sortable AS (
    SELECT *, CASE WHEN order_by IS NULL THEN ''
                   WHEN order_by = 'id' THEN id
                   WHEN order_by IN ('order_label', 'n° pedido') THEN order_label
                   WHEN order_by IN ('warehouse_label', 'almacén') THEN warehouse_label
                   WHEN order_by IN ('order_date', 'fecha') THEN order_day::VARCHAR
                   WHEN order_by IN ('order_number', 'número de orden') THEN order_number
                   WHEN order_by IN ('client_label', 'cliente') THEN client_label
                   WHEN order_by IN ('delivery_count', 'n° entregas') THEN delivery_count::VARCHAR
                   ELSE created_by END AS sorted_by
    FROM listed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
               CASE WHEN direction = 'asc' THEN sort_key END NULLS FIRST,
               CASE WHEN direction = 'desc' THEN sort_key END DESC NULLS LAST, order_id DESC) AS row_no
    FROM (SELECT *, {natural_sort_key_sql("sorted_by")} AS sort_key FROM sortable)),
checked AS (
    SELECT request_id, page::BIGINT AS page, items_per_page::BIGINT AS items_per_page, skip_pagination,
           refused OR coalesce(lower(order_by), 'id') NOT IN (
               'id', 'order_label', 'n° pedido', 'warehouse_label', 'almacén', 'order_date', 'fecha',
               'order_number', 'número de orden', 'client_label', 'cliente', 'delivery_count', 'n° entregas',
               'created_by', 'creado por') AS refused,
           (SELECT count(*) FROM listed WHERE request_id = calls.request_id) AS found
    FROM calls)
SELECT c.request_id,
       CASE WHEN refused THEN 'refused' WHEN row_no IS NULL THEN 'empty' ELSE 'listed' END AS status,
       row_no, {REPORT_COLUMNS},
       CASE WHEN NOT refused THEN ceil(found / items_per_page)::BIGINT END AS total_pages,
       page, items_per_page, CASE WHEN NOT refused THEN found END AS total_items
FROM checked c
LEFT JOIN ranked r ON r.request_id = c.request_id AND NOT refused
 AND (skip_pagination OR (row_no - 1) // items_per_page + 1 = page)"""

ORDER_LISTING_WIDTH_CHECK = f"""
WITH {REPORT_CTE}
SELECT order_id, column_name, width, length(text)::INT AS text_length
FROM (
    SELECT order_id,
           unnest(['order_label', 'warehouse_label', 'order_number', 'client_label', 'created_by']) AS column_name,
           unnest([order_label, warehouse_label, order_number, client_label, created_by]) AS text,
           unnest([20, 20, 100, 255, 255]) AS width
    FROM report WHERE is_open)
WHERE length(text) > width"""

ORDER_LISTING_EXCLUSIONS = """
WITH judged AS (
    SELECT o.company_id, (SELECT count(*) FROM deliveries WHERE order_id = o.order_id) AS delivery_rows,
           CASE WHEN NOT EXISTS (FROM client_accounts WHERE client_id = o.client_id) THEN 'no_account'
                WHEN NOT EXISTS (FROM client_addresses WHERE address_id = o.address_id) THEN 'no_address'
                WHEN NOT EXISTS (FROM portal_users WHERE user_id = o.user_id) THEN 'no_user'
                WHEN NOT EXISTS (FROM client_accounts JOIN companies USING (company_id)
                                 WHERE client_id = o.client_id) THEN 'no_company'
                WHEN NOT EXISTS (FROM deliveries WHERE order_id = o.order_id) THEN 'no_delivery'
                WHEN NOT EXISTS (FROM deliveries WHERE order_id = o.order_id AND state <> 3)
                    THEN 'no_live_delivery'
                WHEN NOT EXISTS (FROM deliveries WHERE order_id = o.order_id AND state NOT IN (2, 3))
                     AND o.order_ts::DATE IS DISTINCT FROM DATE '2025-06-30' THEN 'shipped'
                ELSE 'listed' END AS reason
    FROM sales_orders o)
SELECT company_id, reason, count(*) AS order_count, sum(delivery_rows)::BIGINT AS delivery_rows
FROM judged GROUP BY company_id, reason"""
