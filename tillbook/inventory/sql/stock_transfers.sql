-- Every single spare or missing unit gets its place in line, and equal places are paired.
WITH balances AS (
    SELECT store, brand, greatest(coalesce(sum(on_hand), 0), 0) - (
        SELECT coalesce(sum(sales_quantity), 0)
        FROM retail_sales s
        WHERE s.store = e.store AND s.brand = e.brand AND sales_quantity > 0
          AND sales_date BETWEEN DATE '2016-12-01' AND DATE '2016-12-31'
    ) AS balance
    FROM end_inv e
    WHERE store IS NOT NULL AND brand IS NOT NULL
    GROUP BY store, brand
),
lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY brand, balance > 0 ORDER BY abs(balance) DESC, store) AS place
    FROM (SELECT *, unnest(range(abs(balance)::BIGINT)) FROM balances)
)
SELECT brand, spare.store AS from_store, missing.store AS to_store, count(*) AS units
FROM lined_up spare JOIN lined_up missing USING (brand, place)
WHERE spare.balance > 0 AND missing.balance < 0
GROUP BY ALL
