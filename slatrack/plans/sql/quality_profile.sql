-- Per-load quality after cleaning.
WITH p AS (SELECT load_id, row_idx, status, delivered_at FROM prepared_recorded),
kept_stats AS (
    SELECT load_id, count(*)::BIGINT AS rows,
           count_if(status = 'Cumple')::BIGINT AS met,
           count_if(status = 'No cumple')::BIGINT AS missed,
           count_if(status = 'PTE')::BIGINT AS pending,
           count_if(status NOT IN ('Cumple', 'No cumple', 'PTE'))::BIGINT AS other_status,
           count_if(delivered_at IS NULL)::BIGINT AS no_delivery
    FROM p GROUP BY load_id
),
text_stats AS (
    SELECT load_id,
           count_if(is_kept AND coalesce(amount_txt, '') <> '' AND amount_try IS NULL)::BIGINT AS bad_amount,
           count_if(is_kept AND coalesce(sold_txt, '') <> '' AND sold_ts IS NULL)::BIGINT AS bad_sale_date,
           count_if(NOT is_kept)::BIGINT AS dropped
    FROM landed_parsed GROUP BY load_id
)
SELECT t.load_id, coalesce(rows, 0) AS rows, coalesce(met, 0) AS met, coalesce(missed, 0) AS missed,
       coalesce(pending, 0) AS pending, coalesce(other_status, 0) AS other_status,
       coalesce(no_delivery, 0) AS no_delivery, bad_amount, bad_sale_date, dropped
FROM text_stats t LEFT JOIN kept_stats k ON k.load_id IS NOT DISTINCT FROM t.load_id
ORDER BY t.load_id
