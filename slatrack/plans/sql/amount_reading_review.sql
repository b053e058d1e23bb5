-- Money per load, as typed and with thousands separators.
WITH r AS (
    SELECT load_id, source_file, coalesce(amount_try, 0) AS plain, regexp_replace(amount, '[^0-9.,]', '', 'g') AS kept
    FROM landed_parsed WHERE is_kept
),
g AS (
    SELECT *, CASE WHEN regexp_full_match(kept, '[0-9]{1,3}([.,][0-9]{3})+')
                   THEN replace(replace(kept, '.', ''), ',', '')::DECIMAL(38,2) ELSE plain END AS grouped
    FROM r
)
SELECT load_id, min(source_file) AS source_file, count(*)::BIGINT AS rows, count_if(plain <> grouped)::BIGINT AS changed,
       sum(plain)::DECIMAL(38,2) AS plain_total, sum(grouped)::DECIMAL(38,2) AS grouped_total
FROM g GROUP BY load_id
