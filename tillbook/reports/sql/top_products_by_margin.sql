SELECT * FROM product_totals ORDER BY round(margin_net_pct, 4) DESC NULLS LAST, group_key LIMIT 10
