-- Overlapping deviation counts.
SELECT 'no_deviation' AS bucket, greatest(count(*) - count_if(dispatch_dev > 0), 0)::BIGINT AS n FROM prepared_recorded
UNION ALL
SELECT 'dispatch_late', count_if(dispatch_dev > 0)::BIGINT FROM prepared_recorded
UNION ALL
SELECT 'delivery_late', count_if(delivery_dev > 0)::BIGINT FROM prepared_recorded
