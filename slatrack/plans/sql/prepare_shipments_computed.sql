-- Computed-profile prepared rows.
SELECT load_id, row_idx, order_no, sold_at, delivered_at, city, carrier, dispatch_days, delivery_days,
       sla_days, dispatch_dev, delivery_dev, status, area
FROM prepared_computed
