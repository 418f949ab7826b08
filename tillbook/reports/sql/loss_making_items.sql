SELECT store, brand, sum(sales_quantity)::BIGINT AS units_sold, sum(c.revenue_net) AS revenue_net,
       sum(c.profit_net) AS profit_net,
       CASE WHEN sum(c.revenue_net) >= 0.005
            THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
FROM counted c
WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand
HAVING sum(sales_quantity) > 0 AND round(sum(c.profit_net), 4) < 0
