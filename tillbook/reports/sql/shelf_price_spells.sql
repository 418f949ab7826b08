WITH days AS (
    SELECT store, brand, sales_date, sales_price AS price
    FROM retail_sales
    WHERE store IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity > 0 AND sales_price > 0
    GROUP BY store, brand, sales_date, sales_price
    QUALIFY row_number() OVER (PARTITION BY store, brand, sales_date ORDER BY count(*) DESC, sales_price) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY store, brand ORDER BY sales_date)
              - row_number() OVER (PARTITION BY store, brand, price ORDER BY sales_date) AS island
    FROM days
)
SELECT store, brand, min(sales_date) AS first_date, max(sales_date) AS last_date, price, count(*)::INTEGER AS n_days,
       lag(price) OVER (PARTITION BY store, brand ORDER BY min(sales_date)) AS previous_price
FROM islands
GROUP BY store, brand, price, island
