WITH items AS (
    SELECT store, brand, sum(e.on_hand)::BIGINT AS on_hand, coalesce(sum(e.on_hand * price), 0) AS retail_value, (
        SELECT max(sales_date)
        FROM retail_sales s
        WHERE s.store = e.store AND s.brand = e.brand AND sales_quantity > 0 AND sales_date <= DATE '2016-12-31'
    ) AS last_sale_date
    FROM end_inv e
    WHERE store IS NOT NULL AND brand IS NOT NULL
    GROUP BY store, brand
)
SELECT *, (DATE '2016-12-31' - last_sale_date)::INTEGER AS idle_days
FROM items
WHERE on_hand > 0 AND (idle_days IS NULL OR idle_days >= 90)
