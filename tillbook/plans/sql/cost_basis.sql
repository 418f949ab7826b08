SELECT inventory_id, brand, coalesce(cost_purch, cost_catalog) AS cost_unit,
       CASE WHEN cost_purch IS NOT NULL THEN 'purchases_avg'
            WHEN cost_catalog IS NOT NULL THEN 'catalog_brand'
            ELSE 'missing' END AS cost_source
FROM (SELECT DISTINCT inventory_id, brand FROM sales)
LEFT JOIN item_cost USING (inventory_id)
LEFT JOIN product_cost USING (brand)
