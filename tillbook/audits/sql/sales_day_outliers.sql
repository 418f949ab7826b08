WITH days AS (
    SELECT store, sales_date, sum(sales_quantity)::BIGINT AS units,
           median(units::DOUBLE) OVER (PARTITION BY store, dayofweek(sales_date)) AS median_units
    FROM retail_sales
    WHERE store IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity IS NOT NULL
    GROUP BY store, sales_date
)
SELECT *, median(abs(units - median_units)) OVER (PARTITION BY store, dayofweek(sales_date)) AS mad
FROM days
QUALIFY mad > 0 AND abs(units - median_units) > 5 * mad
