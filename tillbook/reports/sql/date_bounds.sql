SELECT (SELECT min(date) FROM calendar) AS min_date, (SELECT max(date) FROM calendar) AS max_date,
       min(sales_date) AS first_sale, max(sales_date) AS last_sale,
       count(*) FILTER (year(sales_date) IS DISTINCT FROM 2016) AS n_lines_outside
FROM retail_sales
