SELECT *
FROM (
    SELECT 'dim_product' AS table_name, brand AS key_value, count(*) AS n_rows,
           count(DISTINCT (description, size, volume, classification)) AS n_variants
    FROM listed
    GROUP BY brand
    UNION ALL SELECT 'dim_vendor', vendor_no, count(*), count(DISTINCT [vendor_name]) FROM sales GROUP BY vendor_no
    UNION ALL SELECT 'dim_store', store, count(*), count(DISTINCT [city]) FROM stock_counts GROUP BY store
)
WHERE key_value IS NOT NULL AND n_variants > 1
