WITH RECURSIVE lines AS (
    SELECT store, brand, sales_quantity, sales_dollars
    FROM retail_sales
    WHERE store IS NOT NULL AND brand IS NOT NULL AND sales_quantity > 0 AND sales_dollars > 0
),
levels(iteration, store, price_index) AS (
    SELECT DISTINCT 0, store, 1::DOUBLE FROM lines
    UNION ALL
    SELECT iteration + 1, store, sum(sales_dollars) / sum(sales_quantity * chain_price)
    FROM (
        SELECT *, sum(sales_dollars / price_index) OVER w / sum(sales_quantity) OVER w AS chain_price
        FROM lines JOIN levels USING (store)
        WHERE iteration < 10
        WINDOW w AS (PARTITION BY brand)
    )
    GROUP BY iteration, store
)
SELECT store, (SELECT count(DISTINCT brand) FROM lines WHERE lines.store = levels.store) AS n_brands, price_index
FROM levels
WHERE iteration = 10
