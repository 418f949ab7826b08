-- Every single unit gets its place in the queue, and the n-th unit sold takes the n-th unit in.
WITH arrivals(store, brand, date, price, units) AS (
    SELECT store, brand, DATE '2015-12-31', cost_catalog, on_hand FROM beg_inv LEFT JOIN product_cost USING (brand)
    UNION ALL
    SELECT store, brand, receiving_date, purchase_price, quantity
    FROM purchases
    WHERE purchase_price IS NOT NULL AND year(receiving_date) = 2016
),
units_in AS (
    SELECT store, brand, price, row_number() OVER (PARTITION BY store, brand ORDER BY date, price) AS place
    FROM (SELECT *, unnest(range(units)) FROM arrivals)
),
units_out AS (
    SELECT store, brand, month(sales_date)::INTEGER AS month,
           row_number() OVER (PARTITION BY store, brand ORDER BY sales_date) AS place
    FROM (SELECT store, brand, sales_date, unnest(range(sales_quantity)) FROM retail_sales)
    WHERE store IS NOT NULL AND brand IS NOT NULL AND year(sales_date) = 2016
)
SELECT store, brand, month, count(*) AS units_sold, count(price) AS costed_units, coalesce(sum(price), 0) AS fifo_cost
FROM units_out LEFT JOIN units_in USING (store, brand, place)
GROUP BY ALL
