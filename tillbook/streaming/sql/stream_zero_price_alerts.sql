SELECT store, window_start, count(*) AS n_lines,
       count(*) FILTER (sales_price = 0 AND sales_quantity > 0) AS n_anomalies
FROM (SELECT *, sales_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM retail_sales)
WHERE store IS NOT NULL AND sales_date IS NOT NULL
GROUP BY store, window_start
HAVING n_anomalies >= 3 AND 100 * n_anomalies >= n_lines
