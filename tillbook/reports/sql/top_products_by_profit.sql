SELECT * FROM product_totals ORDER BY round(profit_net, 4) DESC NULLS LAST, group_key LIMIT 10
