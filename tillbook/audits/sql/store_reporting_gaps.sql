WITH days AS (
    SELECT DISTINCT store, sales_date FROM retail_sales WHERE store IS NOT NULL AND sales_date IS NOT NULL
),
steps AS (
    SELECT store, sales_date AS last_seen, lead(sales_date) OVER (PARTITION BY store ORDER BY sales_date) AS next_seen
    FROM days
)
SELECT steps.*, count(DISTINCT sales_date)::INTEGER AS n_missing_days
FROM steps JOIN days ON sales_date > last_seen AND sales_date < next_seen
GROUP BY ALL
