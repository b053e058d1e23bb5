-- Kaplan-Meier curve per carrier, business days counted one by one.
WITH today AS (SELECT max(landed_at)::DATE AS today FROM shipment_rows),
l AS (
    SELECT carrier, sold_ts::DATE AS sold, delivered_ts::DATE AS done, coalesce(delivered_ts::DATE, today) AS until
    FROM landed_parsed, today WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_clean, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1
),
n AS (
    SELECT carrier, done IS NOT NULL AS delivered,
           (SELECT count(*) FROM generate_series(sold, until, INTERVAL 1 DAY) g(d)
            WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM holiday_calendar))::INTEGER AS day
    FROM l WHERE carrier IS NOT NULL AND sold IS NOT NULL
),
r AS (
    SELECT e.carrier, e.day, count(*)::BIGINT AS at_risk, count_if(n.delivered AND n.day = e.day)::BIGINT AS delivered
    FROM (SELECT DISTINCT carrier, day FROM n WHERE delivered) e JOIN n ON n.carrier = e.carrier AND n.day >= e.day
    GROUP BY e.carrier, e.day
)
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY carrier ORDER BY day) AS undelivered FROM r
