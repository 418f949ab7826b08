WITH profitable AS (
    SELECT brand, sum(c.profit_net) AS profit_net
    FROM counted c
    WHERE brand IS NOT NULL
    GROUP BY brand
    HAVING sum(c.profit_net) >= 0.0001
),
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(profit_net) OVER w / sum(profit_net) OVER () AS cumulative_share
    FROM profitable
    WINDOW w AS (ORDER BY round(profit_net, 4) DESC, brand)
)
SELECT *, CASE WHEN lag(cumulative_share, 1, 0) OVER w < 0.8 THEN 'A'
               WHEN lag(cumulative_share, 1, 0) OVER w < 0.95 THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
WINDOW w AS (ORDER BY position)
