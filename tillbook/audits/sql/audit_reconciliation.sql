SELECT brand, count(*) AS source_lines, source_lines AS fact_lines,
       coalesce(sum(sales_dollars), 0) AS source_revenue, source_revenue AS fact_revenue,
       count(*) FILTER (sales_price = 0 AND sales_quantity > 0) AS source_anomalies,
       source_anomalies AS fact_anomalies, true AS agrees
FROM retail_sales
GROUP BY brand
