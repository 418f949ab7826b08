WITH entries(store, brand, date, units) AS (
    SELECT store, brand, DATE '2016-01-01', on_hand FROM beg_inv
    UNION ALL SELECT store, brand, receiving_date, quantity FROM purchases
    UNION ALL SELECT store, brand, sales_date, -sales_quantity::BIGINT FROM retail_sales
),
days_out AS (
    SELECT store, brand, c.date, c.date_id, sum(coalesce(units, 0)) AS stock
    FROM entries e JOIN calendar c ON e.date <= c.date
    WHERE store IS NOT NULL AND brand IS NOT NULL AND year(e.date) = 2016
    GROUP BY ALL
    HAVING stock <= 0
)
SELECT store, brand, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS n_days,
       min(stock)::BIGINT AS lowest_stock
FROM (SELECT *, date_id - row_number() OVER (PARTITION BY store, brand ORDER BY date) AS island FROM days_out)
GROUP BY store, brand, island
