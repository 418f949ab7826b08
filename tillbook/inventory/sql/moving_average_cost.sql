WITH RECURSIVE entries(store, brand, date, units) AS (
    SELECT store, brand, DATE '2015-12-31', on_hand FROM beg_inv
    UNION ALL SELECT store, brand, receiving_date, quantity FROM purchases WHERE year(receiving_date) = 2016
    UNION ALL SELECT store, brand, sales_date, -sales_quantity::BIGINT FROM retail_sales WHERE year(sales_date) = 2016
),
days AS (
    SELECT store, brand, receiving_date, sum(quantity)::BIGINT AS received, sum(quantity * purchase_price) AS value
    FROM purchases
    WHERE store IS NOT NULL AND brand IS NOT NULL AND year(receiving_date) = 2016
      AND quantity > 0 AND purchase_price IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY store, brand ORDER BY receiving_date) AS step, (
        SELECT greatest(coalesce(sum(units), 0), 0)::BIGINT
        FROM entries e
        WHERE e.store = d.store AND e.brand = d.brand AND e.date < d.receiving_date
    ) AS stock_before
    FROM days d
),
averages(store, brand, step, average_cost) AS (
    SELECT store, brand, 0::BIGINT, coalesce(cost_catalog, value / received)
    FROM steps LEFT JOIN product_cost USING (brand)
    WHERE step = 1
    UNION ALL
    SELECT s.store, s.brand, s.step, (stock_before * average_cost + value) / (stock_before + received)
    FROM averages a JOIN steps s ON s.store = a.store AND s.brand = a.brand AND s.step = a.step + 1
)
SELECT store, brand, receiving_date, stock_before, received, average_cost
FROM steps JOIN averages USING (store, brand, step)
