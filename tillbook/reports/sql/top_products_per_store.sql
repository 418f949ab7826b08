SELECT store,
       row_number() OVER (PARTITION BY store ORDER BY round(sum(c.profit_net), 4) DESC NULLS LAST, brand)::INTEGER
           AS position,
       brand, sum(c.profit_net) AS profit_net,
       sum(c.revenue_net) AS revenue_net, sum(sales_quantity)::BIGINT AS units_sold,
       CASE WHEN sum(c.revenue_net) >= 0.005
            THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
FROM counted c SEMI JOIN products USING (brand)
WHERE store IS NOT NULL
GROUP BY store, brand
QUALIFY position <= 10
