WITH orphans(fk_name, key_value, revenue) AS (
    SELECT 'product_fk', product_fk, revenue_gross FROM fact ANTI JOIN products ON product_fk = brand
    UNION ALL SELECT 'vendor_fk', vendor_fk, revenue_gross FROM fact ANTI JOIN vendors ON vendor_fk = vendor_no
    UNION ALL SELECT 'store_fk', store_fk, revenue_gross FROM fact ANTI JOIN stores ON store_fk = store_id
    UNION ALL SELECT 'date_fk', date_fk, revenue_gross FROM fact ANTI JOIN calendar ON date_fk = date_id
)
SELECT fk_name, key_value, count(*) AS n_lines, sum(revenue) AS revenue_gross FROM orphans GROUP BY ALL
