WITH sizes(table_name, n_rows) AS (
    SELECT 'fact_sales', count(*) FROM fact
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_vendor', count(*) FROM vendors
    UNION ALL SELECT 'dim_store', count(*) FROM stores
    UNION ALL SELECT 'dim_date', count(*) FROM calendar
),
checks(check_name, table_name, n_failed) AS (
    SELECT 'not_empty', table_name, (n_rows = 0)::BIGINT FROM sizes
    UNION ALL SELECT 'unique_key', 'dim_product', count(*) - count(DISTINCT [brand]) FROM products
    UNION ALL SELECT 'unique_key', 'dim_vendor', count(*) - count(DISTINCT [vendor_no]) FROM vendors
    UNION ALL SELECT 'unique_key', 'dim_store', count(*) - count(DISTINCT [store_id]) FROM stores
    UNION ALL SELECT 'unique_key', 'dim_date', count(*) - count(DISTINCT [date_id]) FROM calendar
    UNION ALL SELECT 'no_orphans', 'dim_product', count(*) FROM fact ANTI JOIN products ON product_fk = brand
    UNION ALL SELECT 'no_orphans', 'dim_vendor', count(*) FROM fact ANTI JOIN vendors ON vendor_fk = vendor_no
    UNION ALL SELECT 'no_orphans', 'dim_store', count(*) FROM fact ANTI JOIN stores ON store_fk = store_id
    UNION ALL SELECT 'no_orphans', 'dim_date', count(*) FROM fact ANTI JOIN calendar ON date_fk = date_id
    UNION ALL SELECT 'row_count', 'fact_sales', abs(count(*) - (SELECT count(*) FROM retail_sales)) FROM fact
    UNION ALL
    SELECT 'gross_covers_net', 'fact_sales', count(*)
    FROM fact
    WHERE NOT is_anomalous_zero_price AND NOT is_cost_missing AND profit_gross < profit_net - 0.000001
)
SELECT check_name, table_name, n_rows, n_failed, n_failed = 0 AS passed FROM checks JOIN sizes USING (table_name)
