-- Headline indicators per workbook, from raw rows through the recorded cleaning.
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
    SELECT h.load_id, h.sheet_idx, h.header_row, s.cells AS hc
    FROM hdr_row h LEFT JOIN sheet_cells s
      ON s.load_id = h.load_id AND s.sheet_idx = h.sheet_idx AND s.row_idx = h.header_row
),
named AS (
    SELECT s.load_id, s.row_idx, c.file_path AS source_file, NULL::TIMESTAMP AS landed_at,
           list_position(h.hc, 'No orden') IS NOT NULL AS has_order_header,
           len(list_filter(s.cells, lambda x: x IS NOT NULL)) > 0 AS any_cell,
           s.cells[list_position(h.hc, 'No orden')] AS order_no,
           s.cells[list_position(h.hc, 'Fecha Venta')] AS sold_on,
           s.cells[list_position(h.hc, 'Fecha de despacho')] AS dispatched_on,
           s.cells[list_position(h.hc, 'Fecha de Entrega')] AS delivered_on,
           s.cells[list_position(h.hc, 'Mes')] AS month_label,
           s.cells[list_position(h.hc, 'Cliente/Proveedor')] AS customer,
           s.cells[list_position(h.hc, 'Codigo')] AS product,
           s.cells[list_position(h.hc, 'Categoria')] AS category,
           s.cells[list_position(h.hc, 'Concepto')] AS concept,
           s.cells[list_position(h.hc, 'Ciudad')] AS city,
           s.cells[list_position(h.hc, 'Transportadora')] AS carrier,
           s.cells[list_position(h.hc, 'No guia')] AS tracking_no,
           s.cells[list_position(h.hc, 'Status entrega')] AS delivery_state,
           s.cells[list_position(h.hc, 'Status Despacho')] AS dispatch_state,
           s.cells[list_position(h.hc, 'Cumple NNS')] AS status,
           s.cells[list_position(h.hc, 'Responsable Incumplimiento')] AS area,
           s.cells[list_position(h.hc, 'Reponsable Incumplimiento')] AS area_alt,
           s.cells[list_position(h.hc, 'Causal de Incumplimiento')] AS cause,
           s.cells[list_position(h.hc, 'Valor despacho')] AS amount,
           s.cells[list_position(h.hc, 'Diferencia valor real vs Estimado')] AS cost_gap,
           s.cells[list_position(h.hc, 'Observaciones')] AS notes
    FROM sheet_cells s
    JOIN chosen c ON c.load_id = s.load_id AND c.sheet_idx = s.sheet_idx
    JOIN hdr h ON h.load_id = s.load_id AND h.sheet_idx = s.sheet_idx
    WHERE s.row_idx > h.header_row
),
shipment_rows AS (
    -- A file without the order header keeps its non-empty rows under a placeholder order.
    SELECT * REPLACE (CASE WHEN has_order_header THEN order_no ELSE 'no-order-header' END AS order_no)
    FROM named WHERE coalesce(any_cell, false)
),
prepared_wb AS ({{prepared_recorded}})
SELECT load_id, source_file AS file_path,
       count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       count_if(status = 'PTE')::BIGINT AS pending,
       printf('%.1f', count_if(status = 'Cumple')::DOUBLE / count(*) * 100)::DOUBLE AS rate,
       count_if(dispatch_dev > 0)::BIGINT AS dispatch_late,
       coalesce(round_even(avg(dispatch_dev) FILTER (WHERE dispatch_dev > 0) * 10, 0) / 10, 0.0) AS dispatch_mean,
       count_if(delivery_dev > 0)::BIGINT AS delivery_late,
       coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean
FROM prepared_wb
GROUP BY load_id, source_file ORDER BY load_id
