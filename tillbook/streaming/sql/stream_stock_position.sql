WITH entries(store, brand, date, units) AS (
    SELECT store, brand, NULL::DATE, on_hand FROM beg_inv
    UNION ALL SELECT store, brand, receiving_date, quantity FROM purchases WHERE year(receiving_date) >= 2016
    UNION ALL SELECT store, brand, sales_date, -sales_quantity::BIGINT FROM retail_sales WHERE year(sales_date) >= 2016
)
SELECT store, brand, coalesce(sum(units), 0)::BIGINT AS book_stock, max(date) AS last_movement,
       book_stock <= 0 AS is_out
FROM entries
WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand
