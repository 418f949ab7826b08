WITH faults AS (
    SELECT 'no_orphans' AS check_name, 'dim_product' AS table_name, product_fk AS key_value, *
    FROM fact ANTI JOIN products ON product_fk = brand
    UNION ALL SELECT 'no_orphans', 'dim_vendor', vendor_fk, * FROM fact ANTI JOIN vendors ON vendor_fk = vendor_no
    UNION ALL SELECT 'no_orphans', 'dim_store', store_fk, * FROM fact ANTI JOIN stores ON store_fk = store_id
    UNION ALL SELECT 'no_orphans', 'dim_date', date_fk, * FROM fact ANTI JOIN calendar ON date_fk = date_id
    UNION ALL
    SELECT 'gross_covers_net', 'fact_sales', NULL, *
    FROM fact
    WHERE NOT is_anomalous_zero_price AND NOT is_cost_missing AND profit_gross < profit_net - 0.000001
)
-- Freshly built dimensions repeat no key.
SELECT check_name, table_name, key_value, inventory_fk, product_fk, vendor_fk, store_fk, date_fk, is_return,
       revenue_gross, excise_tax
FROM faults
