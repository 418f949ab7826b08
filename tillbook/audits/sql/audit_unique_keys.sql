SELECT 'dim_product' AS table_name, count(DISTINCT [brand]) AS n_keys, count(*) - n_keys AS n_extra_rows FROM products
UNION ALL SELECT 'dim_vendor', count(DISTINCT [vendor_no]) AS n_keys, count(*) - n_keys FROM vendors
UNION ALL SELECT 'dim_store', count(DISTINCT [store_id]) AS n_keys, count(*) - n_keys FROM stores
UNION ALL SELECT 'dim_date', count(DISTINCT [date_id]) AS n_keys, count(*) - n_keys FROM calendar
