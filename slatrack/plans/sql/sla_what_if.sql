-- The computed profile's rules under each of the 45 settings, row by row.
WITH s AS (
    SELECT a::INTEGER AS dispatch_limit, b::INTEGER AS main_days, c::INTEGER AS other_days
    FROM range(1, 6) x(a), range(1, 4) y(b), range(3, 6) z(c)
),
r AS (
    SELECT s.*, p.load_id IS NOT NULL AS real, coalesce(dispatch_days > dispatch_limit, false) AS slow, delivery_days IS NULL AS open,
           coalesce(delivery_days > CASE WHEN sla_days = 3 THEN main_days ELSE other_days END, false) AS late
    FROM s LEFT JOIN prepared_computed p ON true
)
SELECT dispatch_limit, main_days, other_days, count_if(real)::BIGINT AS total, count_if(real AND NOT open AND NOT late)::BIGINT AS met,
       count_if(late)::BIGINT AS missed, count_if(real AND open)::BIGINT AS pending,
       CASE WHEN count_if(real) = 0 THEN 0.0
            ELSE printf('%.1f', count_if(real AND NOT open AND NOT late)::DOUBLE / count_if(real) * 100)::DOUBLE END AS rate,
       count_if(slow AND NOT late)::BIGINT AS warehouse, count_if(slow AND late)::BIGINT AS mixed,
       count_if(late AND NOT slow)::BIGINT AS transport
FROM r GROUP BY dispatch_limit, main_days, other_days
