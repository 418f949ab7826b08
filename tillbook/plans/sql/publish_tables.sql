WITH described AS (
    SELECT 'fact_sales' AS table_name, *, row_number() OVER () AS position FROM (DESCRIBE SELECT * FROM fact)
    UNION ALL SELECT 'dim_product', *, row_number() OVER () FROM (DESCRIBE SELECT * FROM products)
    UNION ALL SELECT 'dim_vendor', *, row_number() OVER () FROM (DESCRIBE SELECT * FROM vendors)
    UNION ALL SELECT 'dim_store', *, row_number() OVER () FROM (DESCRIBE SELECT * FROM stores)
    UNION ALL SELECT 'dim_date', *, row_number() OVER () FROM (DESCRIBE SELECT * FROM calendar)
),
filled AS (
    UNPIVOT (
        SELECT 'fact_sales' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM fact
        UNION ALL BY NAME SELECT 'dim_product' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM products
        UNION ALL BY NAME SELECT 'dim_vendor' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM vendors
        UNION ALL BY NAME SELECT 'dim_store' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stores
        UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM calendar
    ) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_values
)
SELECT table_name, column_name, position::INTEGER AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       n_rows, n_rows - n_values AS n_nulls
FROM described JOIN filled USING (table_name, column_name)
