WITH entries(kind, store, inventory_id, brand, units) AS (
    SELECT source_name, store, inventory_id, brand, on_hand FROM stock_counts
    UNION ALL SELECT 'sales', store, inventory_id, brand, sales_quantity FROM sales WHERE year(sales_date) = 2016
),
valued AS (
    SELECT kind, store, CASE WHEN inventory_id IS NOT NULL THEN units * coalesce(cost_purch, cost_catalog) END AS value
    FROM entries LEFT JOIN item_cost USING (inventory_id) LEFT JOIN product_cost USING (brand)
)
SELECT store,
       coalesce(sum(value) FILTER (kind = 'beg_inv'), 0) AS opening_value,
       coalesce(sum(value) FILTER (kind = 'end_inv'), 0) AS closing_value,
       coalesce(sum(value) FILTER (kind = 'sales'), 0) AS cost_of_sales,
       CASE WHEN opening_value + closing_value >= 0.01
            THEN 2 * cost_of_sales / (opening_value + closing_value) END AS turns
FROM valued
WHERE store IS NOT NULL
GROUP BY store
