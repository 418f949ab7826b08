SELECT grouping(store, vendor_no, month)::INTEGER AS total_mask, store, vendor_no, month, count(*) AS n_lines,
       sum(c.revenue_net) AS revenue_net, sum(c.profit_net) AS profit_net,
       CASE WHEN sum(c.revenue_net) >= 0.005
            THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
FROM counted c
GROUP BY CUBE (store, vendor_no, month)
HAVING count(*) > 0
