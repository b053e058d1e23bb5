-- Loads with repeated sheet rows: counts and whether every copy is identical.
WITH g AS (
    SELECT load_id, row_idx, count(*) AS n, count(DISTINCT r) AS variants
    FROM (SELECT load_id, row_idx, row(source_file, load_id, sheet_name, row_idx, landed_at, order_no, sold_on,
                 dispatched_on, delivered_on, month_label, customer, product, category, concept, city, carrier,
                 tracking_no, delivery_state, dispatch_state, status, area, area_alt, cause, amount, cost_gap,
                 notes)::VARCHAR AS r FROM shipment_rows)
    GROUP BY load_id, row_idx
)
SELECT load_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS copies, bool_and(variants = 1) AS identical
FROM g GROUP BY load_id HAVING sum(n) > count(*) ORDER BY load_id
