-- The commonest spelling among those that differ in case, acute accents and outer white space only.
WITH v AS (
    SELECT unnest(['city', 'carrier', 'customer', 'category', 'cause']) AS field,
           unnest([city, carrier, customer, category, cause]) AS value
    FROM prepared_recorded
),
n AS (
    SELECT field, value, count(*)::BIGINT AS n,
           translate(lower(regexp_replace(value, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'áéíóú', 'aeiou') AS folded
    FROM v WHERE value IS NOT NULL GROUP BY field, value
)
SELECT field, value, n, first_value(value) OVER (PARTITION BY field, folded ORDER BY n DESC, value) AS canonical,
       count(*) OVER (PARTITION BY field, folded)::BIGINT AS spellings
FROM n
