SELECT *, dollars - quantity * unit_price AS difference
FROM (
    SELECT 'retail_sales' AS source_name, store, brand, sales_date AS line_date, sales_quantity AS quantity,
           sales_price AS unit_price, sales_dollars AS dollars
    FROM retail_sales
    UNION ALL
    SELECT 'purchases', store, brand, receiving_date, quantity, purchase_price, dollars FROM purchases
)
WHERE abs(difference) > 0.005
