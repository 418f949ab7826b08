WITH billed AS (
    SELECT * EXCLUDE (vendor_name, approval),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(vendor_name|approval)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM invoices
),
kinds(source_name, copies) AS (
    SELECT 'retail_sales', count(*) FROM sales GROUP BY sales
    UNION ALL SELECT 'purchases', count(*) FROM bought GROUP BY bought
    UNION ALL SELECT 'price_catalog', count(*) FROM listed GROUP BY listed
    UNION ALL SELECT source_name, count(*) FROM stock_counts GROUP BY source_name, stock_counts
    UNION ALL SELECT 'invoices', count(*) FROM billed GROUP BY billed
)
SELECT source_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_distinct,
       count(*) FILTER (copies > 1) AS n_repeated, coalesce(max(copies), 0) AS max_copies
FROM (SELECT DISTINCT source_name FROM declared_columns) LEFT JOIN kinds USING (source_name)
GROUP BY source_name
