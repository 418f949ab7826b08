SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY round(sum(c.profit_net), 4) DESC NULLS LAST, brand)::INTEGER
           AS position,
       brand, sum(c.profit_net) AS profit_net, sum(sales_quantity)::BIGINT AS units_sold
FROM counted c SEMI JOIN products USING (brand)
GROUP BY month, brand
QUALIFY position <= 10
