WITH deciding AS (
    SELECT brand, classification, change_id, is_deleted,
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(description|size|volume)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT brand, description, size, volume, classification, change_id FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT *, NULL FROM products ANTI JOIN deciding USING (brand) WHERE brand IS NOT NULL
