-- Rows of carrier 'TransCóndor', all statuses.
SELECT order_no, customer, city, carrier, delivered_at, status, delivery_dev, area
FROM prepared_recorded WHERE carrier = 'TransCóndor'
