SELECT store, month, cost_source, count(*) AS n_lines, sum(revenue_net) AS revenue_net, sum(profit_net) AS profit_net
FROM costed
GROUP BY ALL
