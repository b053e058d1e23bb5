-- Open lines past their service level, business days counted one by one.
WITH today AS (SELECT max(landed_at)::DATE AS day FROM shipment_rows),
lines AS (
    SELECT order_clean AS order_no, product, sold_on, city, carrier, sold_ts::DATE AS sold, delivered_ts
    FROM landed_parsed WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_clean, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1
),
counted AS (
    SELECT l.* EXCLUDE (sold, delivered_ts),
           (SELECT count(*) FROM generate_series(sold, (SELECT day FROM today), INTERVAL 1 DAY) g(d)
            WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM holiday_calendar))::INTEGER AS open_days,
           CASE WHEN EXISTS (SELECT 1 FROM sla_keywords k WHERE contains(translate(lower(trim(l.city, E' \t ')), 'áéíóú', 'aeiou'),
                                                                        translate(lower(trim(k.keyword)), 'áéíóú', 'aeiou')))
                THEN 3 ELSE 5 END AS sla_days
    FROM lines l WHERE sold IS NOT NULL AND delivered_ts IS NULL
)
SELECT *, (open_days - sla_days)::INTEGER AS overdue_days FROM counted WHERE open_days > sla_days
