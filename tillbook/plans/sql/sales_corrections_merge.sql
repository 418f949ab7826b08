SELECT store, sales_date, max(delivery_id) AS delivery_id, count(*) AS n_lines,
       sum(sales_quantity)::BIGINT AS units, sum(sales_dollars) AS revenue_gross
FROM corrected
GROUP BY store, sales_date
