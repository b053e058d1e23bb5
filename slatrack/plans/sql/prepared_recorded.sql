-- Recorded-profile prepared rows of shipment_rows, in DuckDB SQL.
-- Used as the common table `prepared_recorded` by the per-query checks.
WITH stripped AS (
    SELECT s.*,
        regexp_replace(order_no, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_clean,
        regexp_replace(status, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS status_clean,
        regexp_replace(coalesce(area, area_alt), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS area_clean,
        regexp_replace(sold_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sold_txt,
        regexp_replace(dispatched_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dispatched_txt,
        regexp_replace(delivered_on, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS delivered_txt
    FROM shipment_rows s
    WHERE coalesce(order_no, sold_on, dispatched_on, delivered_on, month_label, customer, product,
                   category, concept, city, carrier, tracking_no, delivery_state, dispatch_state,
                   status, area, area_alt, cause, amount, cost_gap, notes) IS NOT NULL
),
kept AS (
    SELECT * FROM stripped WHERE order_clean IS NOT NULL AND order_clean NOT IN ('', 'nan')
),
parsed AS (
    SELECT k.*,
        CASE WHEN regexp_matches(sold_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN
            coalesce(try_strptime(sold_txt, '%d/%m/%Y'), try_strptime(sold_txt, '%d/%m/%Y %H:%M:%S'),
                     try_strptime(sold_txt, '%d-%m-%Y'), try_strptime(sold_txt, '%d-%m-%Y %H:%M:%S'),
                     try_strptime(sold_txt, '%Y-%m-%d'), try_strptime(sold_txt, '%Y-%m-%d %H:%M:%S')) END AS sold_at,
        CASE WHEN regexp_matches(dispatched_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN
            coalesce(try_strptime(dispatched_txt, '%d/%m/%Y'), try_strptime(dispatched_txt, '%d/%m/%Y %H:%M:%S'),
                     try_strptime(dispatched_txt, '%d-%m-%Y'), try_strptime(dispatched_txt, '%d-%m-%Y %H:%M:%S'),
                     try_strptime(dispatched_txt, '%Y-%m-%d'), try_strptime(dispatched_txt, '%Y-%m-%d %H:%M:%S')) END AS dispatched_at,
        CASE WHEN regexp_matches(delivered_txt, '^([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN
            coalesce(try_strptime(delivered_txt, '%d/%m/%Y'), try_strptime(delivered_txt, '%d/%m/%Y %H:%M:%S'),
                     try_strptime(delivered_txt, '%d-%m-%Y'), try_strptime(delivered_txt, '%d-%m-%Y %H:%M:%S'),
                     try_strptime(delivered_txt, '%Y-%m-%d'), try_strptime(delivered_txt, '%Y-%m-%d %H:%M:%S')) END AS delivered_at
    FROM kept k
),
derived AS (
    SELECT p.*,
        CASE WHEN lower(month_label) IN ('enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio',
                                         'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre')
                  AND (month_label = lower(month_label) OR month_label = upper(month_label)
                       OR month_label = upper(month_label[1]) || lower(month_label[2:]))
             THEN list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio',
                                 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'], lower(month_label))
             ELSE month(sold_at) END::INTEGER AS month_no,
        coalesce(month_label, ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
                               'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(sold_at)]) AS month_fill,
        coalesce(TRY_CAST(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS amount_num,
        coalesce(TRY_CAST(regexp_replace(cost_gap, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS cost_gap_num,
        coalesce(greatest(floor((epoch(dispatched_at) - epoch(sold_at)) / 86400), 0), 0)::INTEGER AS dispatch_days,
        coalesce(greatest(floor((epoch(delivered_at) - epoch(sold_at)) / 86400), 0), 0)::INTEGER AS delivery_days,
        CASE WHEN EXISTS (SELECT 1 FROM sla_keywords kw
                          WHERE kw.tier = 'core' AND contains(lower(p.city), kw.keyword))
             THEN 3 ELSE 5 END AS sla_days,
        CASE WHEN delivered_at IS NULL THEN 'PTE'
             WHEN status_clean IN ('CUMPLE', 'cumple') THEN 'Cumple'
             WHEN status_clean IN ('NO CUMPLE', 'no cumple') THEN 'No cumple'
             WHEN status_clean IS NULL
                  OR status_clean IN ('pte', 'PTE', '#N/D', 'NAN', 'nan', 'FALSO', 'Falso', 'falso', '0') THEN 'PTE'
             WHEN status_clean = '' THEN 'Cumple'
             ELSE status_clean END AS status_final
    FROM parsed p
)
SELECT load_id, row_idx, order_clean AS order_no,
       sold_at::TIMESTAMP AS sold_at, dispatched_at::TIMESTAMP AS dispatched_at,
       delivered_at::TIMESTAMP AS delivered_at,
       month_no, month_fill AS month_label, customer, product, category, concept, city, carrier, cause,
       amount_num AS amount, cost_gap_num AS cost_gap, dispatch_days, delivery_days, sla_days,
       CASE WHEN dispatch_days > 1 THEN dispatch_days ELSE 0 END AS dispatch_dev,
       greatest(delivery_days - sla_days, 0) AS delivery_dev,
       status_final AS status,
       CASE WHEN status_final = 'Cumple' THEN '' ELSE area_clean END AS area,
       source_file, landed_at
FROM derived
