-- Recorded-profile prepared rows with the columns of the prepared table.
SELECT load_id, row_idx, order_no, sold_at, dispatched_at, delivered_at, month_no, month_label,
       customer, product, category, concept, city, carrier, cause, amount, cost_gap,
       dispatch_days, delivery_days, sla_days, dispatch_dev, delivery_dev, status, area
FROM prepared_recorded
