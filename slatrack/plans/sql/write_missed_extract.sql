-- Misses of city 'Altavera' blamed on 'Transporte' with delivery deviation of 2 days or more.
SELECT load_id, row_idx, order_no, city, carrier, delivered_at, delivery_dev, area, cause
FROM prepared_recorded
WHERE status = 'No cumple' AND city = 'Altavera' AND area = 'Transporte' AND delivery_dev >= 2
