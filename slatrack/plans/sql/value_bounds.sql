-- Slider bounds of amount and of delivery deviation among misses.
SELECT min(amount) AS amount_min, max(amount) AS amount_max,
       min(delivery_dev) FILTER (WHERE status = 'No cumple')::INTEGER AS dev_min,
       max(delivery_dev) FILTER (WHERE status = 'No cumple')::INTEGER AS dev_max
FROM prepared_recorded
