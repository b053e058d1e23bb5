-- Orders, compliance rate and mean delivery deviation: 'Flota Norte' beside the whole.
WITH a AS (
    SELECT count(*) AS g_orders, count_if(status = 'Cumple') AS g_met,
           avg(delivery_dev) FILTER (WHERE delivery_dev > 0) AS g_mean,
           count_if(carrier = 'Flota Norte') AS s_orders,
           count_if(carrier = 'Flota Norte' AND status = 'Cumple') AS s_met,
           avg(delivery_dev) FILTER (WHERE carrier = 'Flota Norte' AND delivery_dev > 0) AS s_mean
    FROM prepared_recorded
)
SELECT 'orders' AS metric, s_orders::DOUBLE AS selected, g_orders::DOUBLE AS overall FROM a
UNION ALL
SELECT 'compliance_rate',
       CASE WHEN s_orders = 0 THEN 0.0 ELSE printf('%.1f', s_met::DOUBLE / s_orders * 100)::DOUBLE END,
       CASE WHEN g_orders = 0 THEN 0.0 ELSE printf('%.1f', g_met::DOUBLE / g_orders * 100)::DOUBLE END FROM a
UNION ALL
SELECT 'mean_delivery_dev', coalesce(round_even(s_mean * 10, 0) / 10, 0.0), coalesce(round_even(g_mean * 10, 0) / 10, 0.0) FROM a
