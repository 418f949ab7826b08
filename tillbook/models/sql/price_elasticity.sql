WITH weeks AS (
    SELECT brand, ln(sum(sales_quantity)) AS y, ln(sum(sales_quantity * sales_price) / sum(sales_quantity)) AS x
    FROM retail_sales
    WHERE brand IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity > 0 AND sales_price > 0
    GROUP BY brand, date_trunc('week', sales_date)
)
SELECT brand, count(*)::INTEGER AS n_weeks, round(regr_slope(y, x), 9) AS elasticity,
       round(regr_intercept(y, x), 9) AS intercept
FROM weeks
GROUP BY brand
HAVING count(*) >= 8 AND max(x) - min(x) > 0.05
