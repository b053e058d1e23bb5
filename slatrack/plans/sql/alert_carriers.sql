-- One warning naming every carrier whose unrounded rate is under 60.
WITH c AS (
    SELECT carrier, count_if(status = 'Cumple')::DOUBLE / count(*) * 100 AS rate
    FROM prepared_recorded WHERE carrier IS NOT NULL GROUP BY carrier
),
low AS (SELECT count(*) AS n, string_agg(carrier, ', ' ORDER BY carrier) AS names FROM c WHERE rate < 60)
SELECT 'carriers' AS rule, 'warning' AS severity, names AS subject, n::DOUBLE AS value, 60.0::DOUBLE AS threshold,
       printf('%d carrier(s) below %.0f%% compliance: %s', n, 60.0, names) AS message
FROM low WHERE n > 0
