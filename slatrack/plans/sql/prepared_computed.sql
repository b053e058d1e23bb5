-- Computed-profile prepared rows: business days counted day by day,
-- metro-zone SLA over every keyword, derived status and blamed area.
WITH base AS (
    SELECT load_id, row_idx, order_no, sold_at, dispatched_at, delivered_at, city, carrier,
           status AS recorded_status,
           CASE WHEN EXISTS (
                    SELECT 1 FROM sla_keywords kw
                    WHERE contains(
                        translate(lower(regexp_replace(p.city, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'áéíóú', 'aeiou'),
                        translate(lower(trim(kw.keyword)), 'áéíóú', 'aeiou')))
                THEN 3 ELSE 5 END AS sla_days
    FROM prepared_recorded p
),
days AS (
    SELECT b.*,
        CASE WHEN sold_at IS NULL OR dispatched_at IS NULL THEN NULL
             WHEN dispatched_at::DATE < sold_at::DATE THEN 0
             ELSE (SELECT count(*) FROM generate_series(sold_at::DATE, dispatched_at::DATE, INTERVAL 1 DAY) g(d)
                   WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM holiday_calendar)) END::INTEGER AS dispatch_days,
        CASE WHEN sold_at IS NULL OR delivered_at IS NULL THEN NULL
             WHEN delivered_at::DATE < sold_at::DATE THEN 0
             ELSE (SELECT count(*) FROM generate_series(sold_at::DATE, delivered_at::DATE, INTERVAL 1 DAY) g(d)
                   WHERE isodow(d) <= 5 AND d::DATE NOT IN (SELECT holiday FROM holiday_calendar)) END::INTEGER AS delivery_days
    FROM base b
),
devs AS (
    SELECT d.*,
        CASE WHEN dispatch_days IS NULL THEN NULL WHEN dispatch_days > 1 THEN dispatch_days ELSE 0 END AS dispatch_dev,
        CASE WHEN delivery_days IS NULL THEN NULL ELSE greatest(delivery_days - sla_days, 0) END AS delivery_dev
    FROM days d
)
SELECT load_id, row_idx, order_no, sold_at, delivered_at, city, carrier,
       dispatch_days, delivery_days, sla_days, dispatch_dev, delivery_dev,
       CASE WHEN delivery_dev IS NULL THEN 'PTE' WHEN delivery_dev <= 0 THEN 'Cumple' ELSE 'No cumple' END AS status,
       CASE WHEN coalesce(dispatch_dev > 0, false) AND coalesce(delivery_dev > 0, false) THEN 'Mixto (Almacén + Transporte)'
            WHEN coalesce(dispatch_dev > 0, false) THEN 'Almacén/Logística'
            WHEN coalesce(delivery_dev > 0, false) THEN 'Transportadora (' || coalesce(regexp_replace(carrier, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'Transporte') || ')'
            ELSE 'N/A' END AS area,
       recorded_status
FROM devs
