SELECT 'fact_sales' AS table_name, count(*) AS n_rows FROM retail_sales
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_vendor', count(*) FROM vendors
UNION ALL SELECT 'dim_store', count(*) FROM stores
UNION ALL SELECT 'dim_date', count(*) FROM calendar
