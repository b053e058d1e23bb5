-- Rows per landing month by months between sale and landing.
SELECT date_trunc('month', landed_at)::DATE AS landing_month,
       ((year(landed_at) * 12 + month(landed_at)) - (year(sold_ts) * 12 + month(sold_ts)))::INTEGER AS lag_months,
       count(*)::BIGINT AS rows
FROM landed_parsed WHERE sold_ts IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
