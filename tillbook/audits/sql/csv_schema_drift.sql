WITH named AS (
    SELECT source_name, file_name, unnest(header) AS column_name FROM delivered_headers
    UNION SELECT source_name, file_name, column_name FROM delivered_headers JOIN declared_columns USING (source_name)
),
placed AS (
    SELECT named.*, column_type, list_position(header, column_name) AS position, len(header) AS n_fields
    FROM named
    JOIN delivered_headers USING (source_name, file_name)
    LEFT JOIN declared_columns USING (source_name, column_name)
),
cells AS (
    SELECT placed.*,
           regexp_replace(
               nullif(nullif(nullif(nullif(fields[position], ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cell,
           regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)') AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE AS is_double,
           regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND (year(try_cast(cell AS DATE)) > 0) IS TRUE AS is_date
    FROM placed
    LEFT JOIN (SELECT *, len(fields) AS n_fields FROM delivered_records WHERE line_no > 1)
        USING (source_name, file_name, n_fields)
)
SELECT source_name, file_name, column_name, position,
       CASE WHEN position IS NULL THEN 'missing' WHEN column_type IS NULL THEN 'undeclared' ELSE 'declared' END AS status,
       count(cell) AS n_values,
       count(cell) FILTER (NOT CASE column_type
           WHEN 'BIGINT' THEN is_bigint
           WHEN 'INTEGER' THEN is_bigint AND try_cast(cell AS INTEGER) IS NOT NULL
           WHEN 'TINYINT' THEN is_bigint AND try_cast(cell AS TINYINT) IS NOT NULL
           WHEN 'DOUBLE' THEN is_double
           WHEN 'DATE' THEN is_date
       END) AS n_bad,
       CASE nullif(count(cell), 0)
           WHEN count(cell) FILTER (is_bigint) THEN 'bigint'
           WHEN count(cell) FILTER (is_double) THEN 'double'
           WHEN count(cell) FILTER (is_date) THEN 'date'
           WHEN count(cell) THEN 'string'
       END AS found_type
FROM cells
GROUP BY source_name, file_name, column_name, position, column_type
