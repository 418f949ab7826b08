WITH changes AS (
    SELECT store, brand, day, sum(coalesce(units, 0)) AS units
    FROM (
        SELECT store, brand, DATE '2016-01-01' AS day, on_hand AS units FROM beg_inv
        UNION ALL SELECT store, brand, receiving_date, quantity FROM purchases
        UNION ALL SELECT store, brand, sales_date, -sales_quantity FROM retail_sales
    )
    WHERE store IS NOT NULL AND brand IS NOT NULL AND year(day) = 2016
    GROUP BY ALL
),
days AS (
    SELECT i.store, i.brand,
           units IS NULL AND sum(units) OVER (PARTITION BY i.store, i.brand ORDER BY date) <= 0 AS is_empty
    FROM (SELECT store, brand, min(day) AS first_day FROM changes GROUP BY ALL) i
    JOIN calendar ON date >= first_day
    LEFT JOIN changes c ON c.store = i.store AND c.brand = i.brand AND c.day = date
)
SELECT store, brand, count(*) FILTER (is_empty) AS empty_days, count(*) FILTER (NOT is_empty) AS stocked_days,
       profit_net, profit_net * empty_days / greatest(stocked_days, 28) AS lost_profit
FROM days JOIN (SELECT store, brand, sum(profit_net) AS profit_net FROM counted GROUP BY ALL) USING (store, brand)
GROUP BY store, brand, profit_net
HAVING empty_days > 0 AND profit_net >= 0.005
