-- Per distinct city text: rows and the SLA of the simple and metro rules.
WITH c AS (SELECT city, count(*)::BIGINT AS rows FROM shipment_rows WHERE city IS NOT NULL GROUP BY city),
z AS (
    SELECT city, rows,
           CASE WHEN EXISTS (SELECT 1 FROM sla_keywords k WHERE k.tier = 'core' AND contains(lower(c.city), k.keyword))
                THEN 3 ELSE 5 END AS simple_sla,
           CASE WHEN EXISTS (SELECT 1 FROM sla_keywords k
                             WHERE contains(translate(lower(regexp_replace(c.city, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'áéíóú', 'aeiou'),
                                            translate(lower(trim(k.keyword)), 'áéíóú', 'aeiou')))
                THEN 3 ELSE 5 END AS metro_sla
    FROM c
)
SELECT city, rows, simple_sla, metro_sla, simple_sla <> metro_sla AS differs FROM z ORDER BY rows DESC, city
