-- Every prepared column of the rows behind one bar.
SELECT * EXCLUDE (source_file, landed_at) FROM prepared_recorded WHERE city = 'Altavera' AND area = 'Transporte'
