-- Named raw rows: data sheet per file, header among the first ten rows, texts by header position.
WITH chosen AS (
    SELECT load_id, min(file_path) AS file_path,
           coalesce(min(sheet_idx) FILTER (WHERE lower(sheet_name) LIKE '%venta%' OR lower(sheet_name) LIKE '%base%'
                                                 OR lower(sheet_name) LIKE '%despacho%'), 0) AS sheet_idx
    FROM sheet_cells GROUP BY load_id
),
hdr_row AS (
    SELECT c.load_id, c.sheet_idx,
           coalesce(min(s.row_idx) FILTER (WHERE s.row_idx < 10
               AND regexp_matches(lower(array_to_string(s.cells, ' ')), 'fecha|cliente|ciudad|no orden')), 0) AS header_row
    FROM chosen c JOIN sheet_cells s ON s.load_id = c.load_id AND s.sheet_idx = c.sheet_idx
    GROUP BY c.load_id, c.sheet_idx
),
hdr AS (
    SELECT h.load_id, h.sheet_idx, h.header_row, s.cells AS header_cells
    FROM hdr_row h LEFT JOIN sheet_cells s
      ON s.load_id = h.load_id AND s.sheet_idx = h.sheet_idx AND s.row_idx = h.header_row
)
SELECT s.load_id, c.file_path, s.sheet_name, s.row_idx,
       s.cells[list_position(h.header_cells, 'No orden')] AS order_no,
       s.cells[list_position(h.header_cells, 'Fecha Venta')] AS sold_on,
       s.cells[list_position(h.header_cells, 'Ciudad')] AS city,
       s.cells[list_position(h.header_cells, 'Transportadora')] AS carrier,
       s.cells[list_position(h.header_cells, 'Cumple NNS')] AS status,
       s.cells[list_position(h.header_cells, 'Fecha de Entrega')] AS delivered_on,
       s.cells[list_position(h.header_cells, 'Valor despacho')] AS amount,
       coalesce(s.cells[list_position(h.header_cells, 'Responsable Incumplimiento')],
                s.cells[list_position(h.header_cells, 'Reponsable Incumplimiento')]) AS area
FROM sheet_cells s
JOIN chosen c ON c.load_id = s.load_id AND c.sheet_idx = s.sheet_idx
JOIN hdr h ON h.load_id = s.load_id AND h.sheet_idx = s.sheet_idx
WHERE s.row_idx > h.header_row
