-- Rejected or partly unreadable landed rows, one row per reason.
SELECT load_id, row_idx, 'empty_row' AS reason, NULL::VARCHAR AS raw_value FROM landed_parsed WHERE is_empty
UNION ALL
SELECT load_id, row_idx, 'no_order', NULL FROM landed_parsed WHERE NOT is_empty AND NOT is_kept
UNION ALL
SELECT load_id, row_idx, 'bad_sale_date', sold_on FROM landed_parsed
WHERE is_kept AND coalesce(sold_txt, '') <> '' AND sold_ts IS NULL
UNION ALL
SELECT load_id, row_idx, 'bad_dispatch_date', dispatched_on FROM landed_parsed
WHERE is_kept AND coalesce(dispatched_txt, '') <> '' AND dispatched_ts IS NULL
UNION ALL
SELECT load_id, row_idx, 'bad_delivery_date', delivered_on FROM landed_parsed
WHERE is_kept AND coalesce(delivered_txt, '') <> '' AND delivered_ts IS NULL
UNION ALL
SELECT load_id, row_idx, 'bad_amount', amount FROM landed_parsed
WHERE is_kept AND coalesce(amount_txt, '') <> '' AND amount_try IS NULL
