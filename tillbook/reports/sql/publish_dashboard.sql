WITH grouped AS (
    SELECT 'store' AS group_by, store AS group_key, store IN (SELECT store_id FROM stores) AS is_known, * FROM costed
    UNION ALL SELECT 'product', brand, brand IN (SELECT brand FROM products), * FROM costed
    UNION ALL SELECT 'vendor', vendor_no, vendor_no IN (SELECT vendor_no FROM vendors), * FROM costed
)
SELECT group_by, group_key, sales_date, is_known IS TRUE AS in_dimension, count(*) AS n_lines,
       count(*) FILTER (is_return) AS n_returns, count(*) FILTER (is_anomalous_zero_price) AS n_anomalies,
       count(*) FILTER (is_cost_missing) AS n_cost_missing, count(*) FILTER (is_counted) AS n_counted,
       (sum(sales_quantity) FILTER (is_counted))::BIGINT AS units_sold,
       sum(revenue_net) FILTER (is_counted) AS revenue_net, sum(profit_net) FILTER (is_counted) AS profit_net
FROM (SELECT *, NOT is_anomalous_zero_price AND NOT is_cost_missing AS is_counted FROM grouped)
WHERE year(sales_date) = 2016
GROUP BY ALL
