WITH sold AS (
    SELECT store, brand, year(sales_date) AS year, sales_date AS date, sum(sales_quantity) AS units
    FROM retail_sales
    WHERE store IS NOT NULL AND brand IS NOT NULL AND sales_quantity > 0
    GROUP BY ALL
),
demand AS (
    SELECT store, brand, avg(coalesce(units, 0)) AS mean_daily, stddev_pop(coalesce(units, 0)) AS sd_daily
    FROM (SELECT DISTINCT store, brand, year FROM sold)
    JOIN calendar USING (year)
    LEFT JOIN sold USING (store, brand, date)
    GROUP BY store, brand
),
waits AS (
    SELECT store, brand, receiving_date - po_date AS days FROM purchases WHERE days >= 0 AND store IS NOT NULL
)
SELECT *, mean_daily * lead_days + 1.65 * sd_daily * sqrt(lead_days) AS reorder_point
FROM (
    SELECT *, coalesce(
        (SELECT avg(days) FROM waits w WHERE w.store = d.store AND w.brand = d.brand),
        (SELECT avg(days) FROM waits w WHERE w.brand = d.brand)
    ) AS lead_days
    FROM demand d
)
