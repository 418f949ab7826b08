WITH edits AS (
    SELECT brand, NULL::TIMESTAMP AS valid_from, true AS is_listed, max(price) AS price,
           max(purchase_price) AS purchase_price
    FROM price_catalog
    WHERE brand IS NOT NULL
    GROUP BY brand
    UNION ALL
    SELECT brand, changed_at, NOT is_deleted, price, purchase_price
    FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY brand, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT *
    FROM edits
    WINDOW w AS (PARTITION BY brand ORDER BY valid_from NULLS FIRST)
    QUALIFY NOT (is_listed AND coalesce(lag(is_listed) OVER w, false)
                 AND price IS NOT DISTINCT FROM lag(price) OVER w
                 AND purchase_price IS NOT DISTINCT FROM lag(purchase_price) OVER w)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY brand ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY valid_from NULLS FIRST)::INTEGER AS version,
       price, purchase_price, valid_from, valid_to
FROM periods
WHERE is_listed
