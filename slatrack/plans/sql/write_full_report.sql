-- Executive summary of the 'Flota Norte' selection with change against the whole.
WITH a AS (
    SELECT count(*) AS g_orders, count_if(status = 'Cumple') AS g_met,
           count_if(carrier = 'Flota Norte') AS s_orders,
           count_if(carrier = 'Flota Norte' AND status = 'Cumple') AS s_met,
           avg(delivery_dev) FILTER (WHERE carrier = 'Flota Norte' AND delivery_dev > 0) AS s_mean,
           coalesce(sum(amount) FILTER (WHERE carrier = 'Flota Norte'), 0) AS s_amount,
           count(DISTINCT carrier) FILTER (WHERE carrier = 'Flota Norte') AS s_carriers,
           count(DISTINCT city) FILTER (WHERE carrier = 'Flota Norte') AS s_cities
    FROM prepared_recorded
),
r AS (
    SELECT *,
           CASE WHEN s_orders = 0 THEN 0.0 ELSE printf('%.1f', s_met::DOUBLE / s_orders * 100)::DOUBLE END AS s_rate,
           CASE WHEN g_orders = 0 THEN 0.0 ELSE printf('%.1f', g_met::DOUBLE / g_orders * 100)::DOUBLE END AS g_rate
    FROM a
)
SELECT 'orders' AS metric, s_orders::DOUBLE AS value, (s_orders - g_orders)::DOUBLE AS delta FROM r
UNION ALL SELECT 'compliance_rate', s_rate, round_even((s_rate - g_rate) * 10, 0) / 10 FROM r
UNION ALL SELECT 'mean_delivery_dev', coalesce(round_even(s_mean * 10, 0) / 10, 0.0), NULL FROM r
UNION ALL SELECT 'total_amount', s_amount::DOUBLE, NULL FROM r
UNION ALL SELECT 'carriers', s_carriers::DOUBLE, NULL FROM r
UNION ALL SELECT 'cities', s_cities::DOUBLE, NULL FROM r
