-- Whole orders from the latest version of each of their lines.
WITH latest AS (
    SELECT * FROM landed_parsed WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_clean, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1
),
shipment_rows AS (SELECT * EXCLUDE (order_clean, sold_txt, delivered_txt, dispatched_txt, amount_txt) FROM latest),
lines AS ({{prepared_recorded}})
SELECT regexp_replace(order_no, '\.0$', '') AS order_no, count(*)::BIGINT AS lines, count(delivered_at)::BIGINT AS delivered,
       min(sold_at) AS first_sale, CASE WHEN count(delivered_at) = count(*) THEN max(delivered_at) END AS completed_at,
       CASE WHEN bool_or(status = 'No cumple') THEN 'No cumple' WHEN bool_and(status = 'Cumple') THEN 'Cumple' ELSE 'PTE' END AS status,
       sum(amount)::DECIMAL(38,2) AS total_amount
FROM lines GROUP BY 1
