-- Open lines counted day by day.
WITH today AS (SELECT max(landed_at)::DATE AS today FROM shipment_rows),
l AS (
    SELECT carrier, sold_ts::DATE AS sold, dispatched_ts::DATE AS sent, coalesce(delivered_ts::DATE, DATE '9999-01-01') AS done
    FROM landed_parsed WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_clean, product, sold_on ORDER BY landed_at DESC, load_id DESC, row_idx DESC) = 1
),
days AS (
    SELECT carrier, unnest(generate_series(min(sold), any_value(today), INTERVAL 1 DAY))::DATE AS day
    FROM l, today WHERE sold IS NOT NULL GROUP BY carrier
),
counts AS (SELECT carrier, sold, sent, done, count(*) AS n FROM l WHERE sold IS NOT NULL GROUP BY ALL)
SELECT d.carrier, d.day,
       coalesce(sum(n) FILTER (WHERE sold <= day AND done > day AND NOT coalesce(sent <= day, false)), 0)::BIGINT AS waiting,
       coalesce(sum(n) FILTER (WHERE sold <= day AND done > day AND sent <= day), 0)::BIGINT AS in_transit,
       coalesce(sum(n) FILTER (WHERE sold = day AND done > day), 0)::BIGINT AS opened,
       coalesce(sum(n) FILTER (WHERE sold < day AND done = day), 0)::BIGINT AS closed
FROM days d JOIN counts c ON c.carrier IS NOT DISTINCT FROM d.carrier
GROUP BY d.carrier, d.day
