WITH months AS (
    SELECT vendor_no, month, sum(profit_net) AS profit_net FROM counted WHERE vendor_no IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT e.profit_net FROM months e WHERE e.vendor_no = m.vendor_no AND e.month = m.month - 1) AS previous_profit,
       (SELECT sum(e.profit_net) FROM months e WHERE e.vendor_no = m.vendor_no AND e.month <= m.month) AS ytd_profit,
       row_number() OVER ranking::INTEGER AS position
FROM months m
WINDOW ranking AS (PARTITION BY month ORDER BY round(profit_net, 4) DESC NULLS LAST, vendor_no)
