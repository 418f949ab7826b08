SELECT vendor_number, date_trunc('month', receiving_date)::DATE AS month_start, count(*) AS n_lines,
       count(*) FILTER (purchase_price - cost_catalog > 0.0001) AS n_above,
       sum(quantity * purchase_price) AS paid_dollars, sum(quantity * cost_catalog) AS standard_dollars
FROM purchases JOIN product_cost USING (brand)
WHERE quantity > 0 AND purchase_price IS NOT NULL AND cost_catalog IS NOT NULL
GROUP BY ALL
