WITH entries(kind, store, brand, units) AS (
    SELECT 'opening', store, brand, on_hand FROM beg_inv
    UNION ALL SELECT 'received', store, brand, quantity FROM purchases WHERE year(receiving_date) = 2016
    UNION ALL SELECT 'sold', store, brand, sales_quantity FROM retail_sales WHERE year(sales_date) = 2016
    UNION ALL SELECT 'closing', store, brand, on_hand FROM end_inv
)
SELECT store, brand,
       coalesce(sum(units) FILTER (kind = 'opening'), 0)::BIGINT AS opening,
       coalesce(sum(units) FILTER (kind = 'received'), 0)::BIGINT AS received,
       coalesce(sum(units) FILTER (kind = 'sold'), 0)::BIGINT AS sold,
       coalesce(sum(units) FILTER (kind = 'closing'), 0)::BIGINT AS closing,
       opening + received - sold - closing AS shrinkage, bool_or(kind = 'closing') AS counted_at_end
FROM entries
WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand
