-- Pending rows per carrier, without delivery date, and the oldest pending sale.
SELECT carrier, count(*)::BIGINT AS pending,
       count_if(delivered_at IS NULL)::BIGINT AS no_delivery,
       min(sold_at) AS oldest_sale
FROM prepared_recorded WHERE status = 'PTE' AND carrier IS NOT NULL
GROUP BY carrier ORDER BY pending DESC, carrier
