-- Lines of the largest load, and the version that holds without it.
WITH big AS (SELECT load_id AS gone FROM shipment_rows GROUP BY load_id ORDER BY count(*) DESC, load_id DESC LIMIT 1),
v AS (
    SELECT DISTINCT order_clean AS order_no, product, sold_on, load_id, row_idx, landed_at, delivered_on, status, load_id = gone AS ours
    FROM landed_parsed, big WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
),
now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_no, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1),
later AS (SELECT * FROM v WHERE NOT ours QUALIFY row_number() OVER (PARTITION BY order_no, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1)
SELECT k.order_no, k.product, k.sold_on,
       CASE WHEN l.load_id IS NULL THEN 'removed' WHEN n.ours THEN 'restored' ELSE 'unchanged' END AS effect,
       l.load_id, l.row_idx, l.landed_at, l.delivered_on, l.status
FROM (SELECT DISTINCT order_no, product, sold_on FROM v WHERE ours) k
JOIN now n USING (order_no, product, sold_on) LEFT JOIN later l USING (order_no, product, sold_on)
