WITH halves AS (
    SELECT brand, month <= 6 AS is_first, sum(sales_quantity) AS q, sum(revenue_net) / q AS p, sum(total_cost) / q AS c
    FROM counted
    WHERE sales_quantity IS NOT NULL AND sales_dollars IS NOT NULL AND excise_tax IS NOT NULL
    GROUP BY brand, is_first
    HAVING q > 0
)
SELECT a.brand, round(a.q * (a.p - a.c), 6) AS profit_first, round(b.q * (b.p - b.c), 6) AS profit_second,
       round((b.q - a.q) * (a.p - a.c), 6) AS volume_effect, round(b.q * (b.p - a.p), 6) AS price_effect,
       round(b.q * (a.c - b.c), 6) AS cost_effect
FROM halves a JOIN halves b ON a.brand = b.brand AND a.is_first AND NOT b.is_first
