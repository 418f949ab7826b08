SELECT CASE WHEN inventory_id IN (SELECT inventory_id FROM item_cost) THEN 'purchases_avg'
            WHEN brand IN (SELECT brand FROM product_cost WHERE cost_catalog IS NOT NULL) THEN 'catalog_brand'
            ELSE 'missing' END AS cost_source,
       count(*) AS n_items
FROM (SELECT DISTINCT inventory_id, brand FROM sales)
GROUP BY cost_source
