-- Shared views: delivered CSV lines taken apart into cells, and the verdict on each line.
declared_columns AS (
    SELECT 'retail_sales' AS source_name, column_name, column_type FROM (DESCRIBE retail_sales)
    UNION ALL SELECT 'purchases', column_name, column_type FROM (DESCRIBE purchases)
    UNION ALL SELECT 'price_catalog', column_name, column_type FROM (DESCRIBE price_catalog)
    UNION ALL SELECT 'beg_inv', column_name, column_type FROM (DESCRIBE beg_inv)
    UNION ALL SELECT 'end_inv', column_name, column_type FROM (DESCRIBE end_inv)
    UNION ALL SELECT 'invoices', column_name, column_type FROM (DESCRIBE invoices)
),
delivered_records AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
    WHERE source_name IN (SELECT source_name FROM declared_columns)
),
delivered_headers AS (
    SELECT source_name, file_name,
           [regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR name IN fields] AS header
    FROM delivered_records
    WHERE line_no = 1
),
delivered_cells AS (
    SELECT * EXCLUDE (cell),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(cell)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM (
        SELECT source_name, file_name, line_no, line_text, column_name, column_type,
               list_position(header, column_name) AS place, len(fields) = len(header) AS fits, fields[place] AS cell
        FROM delivered_records
        LEFT JOIN delivered_headers USING (source_name, file_name)
        JOIN declared_columns USING (source_name)
        WHERE line_no > 1
    )
),
delivered_lines AS (
    SELECT source_name, file_name, line_no, line_text, count(*) - count(cell) AS n_nulls,
           CASE WHEN count(place) < count(*) THEN 'missing_column'
                WHEN NOT bool_and(fits) THEN 'field_count'
                WHEN NOT bool_and(CASE
                    WHEN cell IS NULL OR column_type = 'VARCHAR' THEN true
                    WHEN column_type = 'DATE'
                        THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND year(try_cast(cell AS DATE)) > 0
                    WHEN column_type = 'DOUBLE'
                        THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)') AND isfinite(try_cast(cell AS DOUBLE))
                    WHEN NOT regexp_full_match(cell, '[+-]?\d+') THEN false
                    WHEN column_type = 'TINYINT' THEN try_cast(cell AS TINYINT) IS NOT NULL
                    WHEN column_type = 'INTEGER' THEN try_cast(cell AS INTEGER) IS NOT NULL
                    ELSE try_cast(cell AS BIGINT) IS NOT NULL
                END IS TRUE) THEN 'bad_value' END AS reason,
           map(list(column_name), list(cell)) AS cells
    FROM delivered_cells
    GROUP BY source_name, file_name, line_no, line_text
),
delivered_sales AS (
    SELECT file_name, line_no, cells['inventory_id'] AS inventory_id, try_cast(cells['store'] AS BIGINT) AS store,
           try_cast(cells['brand'] AS BIGINT) AS brand, cells['description'] AS description, cells['size'] AS size,
           try_cast(cells['sales_quantity'] AS INTEGER) AS sales_quantity,
           try_cast(cells['sales_dollars'] AS DOUBLE) AS sales_dollars,
           try_cast(cells['sales_price'] AS DOUBLE) AS sales_price,
           try_cast(cells['sales_date'] AS DATE) AS sales_date, cells['volume'] AS volume,
           try_cast(cells['classification'] AS TINYINT) AS classification,
           try_cast(cells['excise_tax'] AS DOUBLE) AS excise_tax,
           try_cast(cells['vendor_no'] AS BIGINT) AS vendor_no, cells['vendor_name'] AS vendor_name
    FROM delivered_lines
    WHERE source_name = 'retail_sales'
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
)
