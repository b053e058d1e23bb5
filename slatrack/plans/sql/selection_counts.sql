-- Selected and total rows under the dashboard filter lists.
SELECT count_if(month_label IN ('Mayo', 'Junio') AND carrier IN ('Rápido Andino', 'Flota Norte')
                AND category IN ('Hogar', 'Tecnología') AND concept IN ('Venta'))::BIGINT AS selected,
       count(*)::BIGINT AS total,
       count_if(month_label IN ('Mayo', 'Junio') AND carrier IN ('Rápido Andino', 'Flota Norte')
                AND category IN ('Hogar', 'Tecnología') AND concept IN ('Venta')) < count(*) AS filtered
FROM prepared_recorded
