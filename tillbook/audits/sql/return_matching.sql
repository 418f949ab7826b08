SELECT *, (return_date - sold_date)::INTEGER AS days_since_sale
FROM (
    SELECT store, brand, sales_date AS return_date, sales_quantity, sales_price, (
        SELECT max(s.sales_date)
        FROM retail_sales s
        WHERE s.sales_quantity > 0 AND s.store = r.store AND s.brand = r.brand
          AND s.sales_price = r.sales_price AND s.sales_date <= r.sales_date
    ) AS sold_date
    FROM retail_sales r
    WHERE sales_quantity < 0
)
