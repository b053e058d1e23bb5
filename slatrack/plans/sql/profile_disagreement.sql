-- Per carrier, rows whose typed and computed statuses differ.
SELECT carrier, count(*)::BIGINT AS rows,
       count_if(recorded_status IS DISTINCT FROM status)::BIGINT AS differ,
       count_if(recorded_status = 'Cumple' AND status = 'No cumple')::BIGINT AS met_vs_missed,
       count_if(recorded_status = 'No cumple' AND status = 'Cumple')::BIGINT AS missed_vs_met,
       round_even(count_if(recorded_status IS DISTINCT FROM status)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS share
FROM prepared_computed WHERE carrier IS NOT NULL
GROUP BY carrier ORDER BY rows DESC, carrier
