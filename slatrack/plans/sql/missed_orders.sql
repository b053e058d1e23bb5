-- Rows whose status is exactly 'No cumple'.
SELECT load_id, row_idx, order_no, city, carrier, delivery_dev, area, cause
FROM prepared_recorded WHERE status = 'No cumple'
