WITH labelled AS (
    SELECT 'product' AS group_by, brand AS group_key, p.description AS group_label, s.*
    FROM scoped s JOIN products p USING (brand)
    UNION ALL
    SELECT 'vendor', vendor_no, v.vendor_name, s.* FROM scoped s JOIN vendors v USING (vendor_no)
),
totals AS (
    SELECT scope_id, group_by, group_key, group_label, sum(c.profit_net) AS profit_net,
           sum(c.revenue_net) AS revenue_net, sum(sales_quantity)::BIGINT AS units_sold,
           CASE WHEN sum(c.revenue_net) >= 0.005
                THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
    FROM labelled c
    WHERE NOT is_anomalous_zero_price AND NOT is_cost_missing
    GROUP BY ALL
),
scored AS (
    SELECT *, 'profit' AS rank_by, profit_net AS score FROM totals
    UNION ALL
    SELECT *, 'margin', margin_net_pct FROM totals
)
SELECT scope_id, group_by, rank_by, row_number() OVER ranking::INTEGER AS position,
       group_key, group_label, profit_net, revenue_net, units_sold, margin_net_pct
FROM scored
WINDOW ranking AS (PARTITION BY scope_id, group_by, rank_by ORDER BY round(score, 4) DESC NULLS LAST, group_key)
QUALIFY position <= 10
