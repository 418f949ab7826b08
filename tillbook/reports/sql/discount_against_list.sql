WITH priced AS (
    SELECT s.*, coalesce(
        (SELECT [CASE WHEN NOT c.is_deleted THEN c.price END]
         FROM catalog_changes c
         WHERE c.brand = s.brand AND c.changed_at < s.sales_date::TIMESTAMP
         ORDER BY c.changed_at DESC, c.change_id DESC
         LIMIT 1),
        (SELECT [max(p.price)] FROM price_catalog p WHERE p.brand = s.brand)
    )[1] AS list_price
    FROM retail_sales s
    WHERE sales_date IS NOT NULL AND sales_price IS NOT NULL AND sales_quantity > 0
)
SELECT brand, date_trunc('month', sales_date)::DATE AS month_start, count(*) AS n_lines,
       count(*) FILTER (sales_price < list_price) AS n_below_list,
       sum(sales_quantity * list_price) AS list_dollars, sum(sales_quantity * sales_price) AS charged_dollars
FROM priced
WHERE list_price > 0
GROUP BY ALL
