WITH lines AS (
    SELECT s.inventory_id, sales_date, sales_quantity, cost_catalog, (
        SELECT sum(coalesce(purchase_price, 0) * quantity) / sum(quantity)
        FROM bought b
        WHERE b.inventory_id = s.inventory_id AND quantity > 0 AND receiving_date <= s.sales_date
    ) AS cost_then
    FROM sales s LEFT JOIN product_cost USING (brand)
    WHERE s.inventory_id IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity IS NOT NULL
)
SELECT inventory_id, date_trunc('month', sales_date)::DATE AS month_start, count(*) AS n_lines,
       count(cost_then) AS n_from_purchases, count(*) - count(coalesce(cost_then, cost_catalog)) AS n_uncosted,
       sum(coalesce(cost_then, cost_catalog) * sales_quantity) AS total_cost
FROM lines
GROUP BY ALL
