-- Rows kept by the dashboard filter lists.
SELECT load_id, row_idx, month_label, carrier, category, concept, status
FROM prepared_recorded
WHERE month_label IN ('Mayo', 'Junio')
  AND carrier IN ('Rápido Andino', 'Flota Norte')
  AND category IN ('Hogar', 'Tecnología')
  AND concept IN ('Venta')
