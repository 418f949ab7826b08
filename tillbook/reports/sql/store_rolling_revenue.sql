WITH days AS (
    SELECT t.store, c.date AS sales_date, coalesce(sum(s.sales_dollars - s.excise_tax), 0) AS revenue_net
    FROM (SELECT DISTINCT store, year(sales_date) AS year FROM retail_sales WHERE store IS NOT NULL) t
    JOIN calendar c USING (year)
    LEFT JOIN retail_sales s ON s.store = t.store AND s.sales_date = c.date
    GROUP BY t.store, c.date
)
SELECT *,
       sum(revenue_net) OVER (PARTITION BY store ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue_net) OVER (PARTITION BY store ORDER BY sales_date ROWS 27 PRECEDING) AS revenue_28d,
       sum(revenue_net) OVER (PARTITION BY store ORDER BY sales_date) AS revenue_ytd
FROM days
