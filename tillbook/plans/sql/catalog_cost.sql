SELECT * FROM product_cost
