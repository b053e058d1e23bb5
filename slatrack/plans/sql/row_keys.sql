-- Text key per prepared row: order, product and carrier, null as 'nan'.
SELECT load_id, row_idx,
       coalesce(order_no, 'nan') || '_' || coalesce(product, 'nan') || '_' || coalesce(carrier, 'nan') AS row_key
FROM prepared_recorded
