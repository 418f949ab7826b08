WITH unlisted AS (
    SELECT *, count(description) OVER (PARTITION BY brand, description) AS n_description,
           count(size) OVER (PARTITION BY brand, size) AS n_size,
           count(volume) OVER (PARTITION BY brand, volume) AS n_volume,
           count(classification) OVER (PARTITION BY brand, classification) AS n_classification
    FROM sales ANTI JOIN price_catalog USING (brand)
    WHERE brand IS NOT NULL
)
SELECT brand, first(description ORDER BY n_description DESC, description) AS description,
       first(size ORDER BY n_size DESC, size) AS size, first(volume ORDER BY n_volume DESC, volume) AS volume,
       first(classification ORDER BY n_classification DESC, classification) AS classification,
       count(*) AS n_lines, min(sales_date) AS first_sold
FROM unlisted
GROUP BY brand
