-- Current version per shipment line: latest landing, then highest load and row.
WITH v AS (
    SELECT order_clean AS order_no, product, sold_on, load_id, row_idx, landed_at, delivered_on, status
    FROM landed_parsed WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_no, product, sold_on
                                 ORDER BY landed_at DESC, load_id DESC, row_idx DESC) AS pos,
           count(DISTINCT (load_id, row_idx)) OVER (PARTITION BY order_no, product, sold_on) AS versions
    FROM v
)
SELECT order_no, product, sold_on, load_id, row_idx, landed_at, delivered_on, status, versions::BIGINT AS versions
FROM ranked WHERE pos = 1
