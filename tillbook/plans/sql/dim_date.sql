SELECT *, (SELECT count(*) FROM retail_sales WHERE sales_date = calendar.date) AS n_lines FROM calendar
