WITH lines AS (
    SELECT vendor_number, CASE WHEN receiving_date >= po_date THEN (receiving_date - po_date)::INTEGER END AS days
    FROM purchases
    WHERE vendor_number IS NOT NULL
)
SELECT vendor_number, count(days) AS n_valid, count(*) - n_valid AS n_invalid, avg(days) AS mean_days,
       list(days ORDER BY days)[(n_valid + 1) // 2] AS p50_days,
       list(days ORDER BY days)[(9 * n_valid + 9) // 10] AS p90_days, max(days) AS max_days
FROM lines
GROUP BY vendor_number
