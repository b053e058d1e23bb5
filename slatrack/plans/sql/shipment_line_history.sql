-- States of every line: runs of versions with the same delivery date and status.
WITH v AS (
    SELECT DISTINCT order_clean AS order_no, product, sold_on, landed_at, load_id, row_idx, delivered_on, status
    FROM landed_parsed WHERE is_kept AND product IS NOT NULL AND sold_on IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER line AS k,
           row_number() OVER (PARTITION BY order_no, product, sold_on, delivered_on, status
                              ORDER BY landed_at, load_id, row_idx) AS same
    FROM v WINDOW line AS (PARTITION BY order_no, product, sold_on ORDER BY landed_at, load_id, row_idx)
),
states AS (
    SELECT order_no, product, sold_on, delivered_on, status, min(k) AS first_k, min(landed_at) AS valid_from, count(*) AS versions
    FROM numbered GROUP BY order_no, product, sold_on, delivered_on, status, k - same
)
SELECT order_no, product, sold_on, (row_number() OVER line)::INTEGER AS state_no, delivered_on, status, valid_from,
       lead(valid_from) OVER line AS valid_to, versions::BIGINT AS versions
FROM states WINDOW line AS (PARTITION BY order_no, product, sold_on ORDER BY first_k)
