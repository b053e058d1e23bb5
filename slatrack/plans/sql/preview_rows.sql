-- First five rows of each load in sheet order (copies are identical rows).
SELECT load_id, row_idx, order_no, sold_at, city, status FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY row_idx) AS pos FROM prepared_recorded
) WHERE pos <= 5
