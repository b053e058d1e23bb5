-- Sheets of each workbook: size, widest row, detected header cells, data-sheet flag.
WITH chosen AS (
    SELECT load_id,
           coalesce(min(sheet_idx) FILTER (WHERE lower(sheet_name) LIKE '%venta%' OR lower(sheet_name) LIKE '%base%'
                                                 OR lower(sheet_name) LIKE '%despacho%'), 0) AS data_sheet
    FROM sheet_cells GROUP BY load_id
),
stats AS (
    SELECT load_id, sheet_idx, min(file_path) AS file_path, min(sheet_name) AS sheet_name,
           count(*)::BIGINT AS n_rows, coalesce(max(len(cells)), 0)::INTEGER AS n_cols,
           coalesce(min(row_idx) FILTER (WHERE row_idx < 10
               AND regexp_matches(lower(array_to_string(cells, ' ')), 'fecha|cliente|ciudad|no orden')), 0) AS header_row
    FROM sheet_cells GROUP BY load_id, sheet_idx
)
SELECT st.load_id, st.sheet_idx, st.file_path, st.sheet_name, st.n_rows, st.n_cols, s.cells AS header_cells,
       st.sheet_idx = c.data_sheet AS is_data_sheet
FROM stats st
LEFT JOIN sheet_cells s ON s.load_id = st.load_id AND s.sheet_idx = st.sheet_idx AND s.row_idx = st.header_row
LEFT JOIN chosen c ON c.load_id = st.load_id
ORDER BY st.load_id, st.sheet_idx
