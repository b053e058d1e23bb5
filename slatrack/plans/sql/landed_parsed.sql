-- Every landed row with its cleaning flags and parsed dates and amount (null when unreadable).
WITH s AS (
    SELECT r.*,
        coalesce(order_no, sold_on, dispatched_on, delivered_on, month_label, customer, product,
                 category, concept, city, carrier, tracking_no, delivery_state, dispatch_state,
                 status, area, area_alt, cause, amount, cost_gap, notes) IS NULL AS is_empty,
        regexp_replace(order_no, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_clean,
        regexp_replace(sold_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sold_txt,
        regexp_replace(dispatched_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dispatched_txt,
        regexp_replace(delivered_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delivered_txt,
        regexp_replace(amount, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS amount_txt
    FROM shipment_rows r
)
SELECT s.*,
    (NOT is_empty) AND order_clean IS NOT NULL AND order_clean NOT IN ('', 'nan') AS is_kept,
    CASE WHEN regexp_matches(sold_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN coalesce(try_strptime(sold_txt, '%d/%m/%Y'), try_strptime(sold_txt, '%d/%m/%Y %H:%M:%S'), try_strptime(sold_txt, '%d-%m-%Y'), try_strptime(sold_txt, '%d-%m-%Y %H:%M:%S'), try_strptime(sold_txt, '%Y-%m-%d'), try_strptime(sold_txt, '%Y-%m-%d %H:%M:%S')) END AS sold_ts,
    CASE WHEN regexp_matches(dispatched_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN coalesce(try_strptime(dispatched_txt, '%d/%m/%Y'), try_strptime(dispatched_txt, '%d/%m/%Y %H:%M:%S'), try_strptime(dispatched_txt, '%d-%m-%Y'), try_strptime(dispatched_txt, '%d-%m-%Y %H:%M:%S'), try_strptime(dispatched_txt, '%Y-%m-%d'), try_strptime(dispatched_txt, '%Y-%m-%d %H:%M:%S')) END AS dispatched_ts,
    CASE WHEN regexp_matches(delivered_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN coalesce(try_strptime(delivered_txt, '%d/%m/%Y'), try_strptime(delivered_txt, '%d/%m/%Y %H:%M:%S'), try_strptime(delivered_txt, '%d-%m-%Y'), try_strptime(delivered_txt, '%d-%m-%Y %H:%M:%S'), try_strptime(delivered_txt, '%Y-%m-%d'), try_strptime(delivered_txt, '%Y-%m-%d %H:%M:%S')) END AS delivered_ts,
    TRY_CAST(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS amount_try
FROM s
