-- Shared views: the sources with clean text, unit costs, the costed sales lines and the star schema.
sales AS (
    SELECT * EXCLUDE (inventory_id, description, size, volume, vendor_name),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(inventory_id|description|size|volume|vendor_name)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM retail_sales
),
bought AS (
    SELECT * EXCLUDE (inventory_id, description, size, vendor_name),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(inventory_id|description|size|vendor_name)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM purchases
),
listed AS (
    SELECT * EXCLUDE (description, size, volume, vendor_name),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(description|size|volume|vendor_name)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM price_catalog
),
stock_counts AS (
    SELECT * EXCLUDE (inventory_id, city, description, size),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(inventory_id|city|description|size)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM (SELECT 'beg_inv' AS source_name, * FROM beg_inv UNION ALL SELECT 'end_inv', * FROM end_inv)
),
item_cost AS (
    SELECT inventory_id, sum(quantity)::BIGINT AS total_quantity,
           sum(coalesce(purchase_price, 0) * quantity) / sum(quantity) AS cost_purch
    FROM bought
    WHERE quantity > 0 AND inventory_id IS NOT NULL
    GROUP BY inventory_id
),
product_cost AS (
    SELECT brand, count(*) AS n_listings, avg(purchase_price) AS cost_catalog
    FROM price_catalog
    WHERE brand IS NOT NULL
    GROUP BY brand
),
costed AS (
    SELECT s.inventory_id, store, s.brand, description, size, sales_quantity, sales_dollars, sales_price,
           sales_date, volume, classification, excise_tax, vendor_no, vendor_name,
           sales_quantity < 0 AS is_return,
           sales_price = 0 AND sales_quantity > 0 AS is_anomalous_zero_price,
           CASE WHEN s.inventory_id IS NOT NULL THEN coalesce(cost_purch, cost_catalog) END AS cost_unit,
           CASE WHEN s.inventory_id IS NULL THEN NULL
                WHEN cost_purch IS NOT NULL THEN 'purchases_avg'
                WHEN cost_catalog IS NOT NULL THEN 'catalog_brand'
                ELSE 'missing' END AS cost_source,
           cost_source = 'missing' AS is_cost_missing,
           cost_unit * sales_quantity AS total_cost,
           sales_dollars AS revenue_gross,
           sales_dollars - excise_tax AS revenue_net,
           revenue_gross - total_cost AS profit_gross,
           revenue_net - total_cost AS profit_net,
           CASE WHEN year(sales_date) = 2016 THEN month(sales_date)::INTEGER END AS month
    FROM sales s
    LEFT JOIN item_cost i ON s.inventory_id = i.inventory_id
    LEFT JOIN product_cost p ON s.brand = p.brand
),
counted AS (
    SELECT * FROM costed WHERE year(sales_date) = 2016 AND NOT is_anomalous_zero_price AND NOT is_cost_missing
),
fact AS (
    SELECT inventory_id AS inventory_fk, brand AS product_fk, vendor_no AS vendor_fk, store AS store_fk,
           CASE WHEN year(sales_date) = 2016 THEN (sales_date - DATE '2016-01-01')::BIGINT END AS date_fk,
           sales_quantity, revenue_gross, revenue_net, excise_tax, total_cost, profit_gross, profit_net,
           is_return, is_anomalous_zero_price, is_cost_missing, cost_source
    FROM costed
),
products AS (
    SELECT brand, description, size, volume, classification
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY description, size, volume, classification) = 1
),
vendors AS (
    SELECT vendor_no, min(vendor_name) AS vendor_name FROM sales WHERE vendor_no IS NOT NULL GROUP BY vendor_no
),
stores AS (
    SELECT store AS store_id, min(city) AS city FROM stock_counts GROUP BY store
),
calendar AS (
    SELECT date_id, DATE '2016-01-01' + date_id::INTEGER AS date, year(date)::INTEGER AS year,
           month(date)::TINYINT AS month, quarter(date)::TINYINT AS quarter
    FROM range(366) AS ids(date_id)
),
corrected_days AS (
    SELECT *
    FROM sales_corrections
    WHERE store IS NOT NULL AND sales_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY store, sales_date ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
corrected AS (
    SELECT * EXCLUDE (inventory_id),
           regexp_replace(
               nullif(nullif(nullif(nullif(
                   COLUMNS('^(inventory_id)$'), ''), 'None'), 'NULL'), 'null'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS "\1"
    FROM (
        SELECT * FROM retail_sales ANTI JOIN corrected_days USING (store, sales_date)
        UNION ALL BY NAME
        SELECT * FROM corrected_days
    )
)
