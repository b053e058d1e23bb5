-- Rows whose amount lies in [50000, 200000].
SELECT load_id, row_idx, order_no, amount FROM prepared_recorded WHERE amount BETWEEN 50000 AND 200000
