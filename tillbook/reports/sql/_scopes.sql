-- Shared views: the costed lines of each saved selection, and the totals that rankings sort.
scoped AS (
    SELECT r.scope_id, c.*
    FROM report_scopes r
    JOIN costed c ON r.date_from IS NULL OR r.date_to IS NULL OR c.sales_date BETWEEN r.date_from AND r.date_to
    WHERE year(c.sales_date) = 2016
      AND (r.scope_id NOT IN (SELECT scope_id FROM scope_stores)
           OR EXISTS (SELECT 1 FROM scope_stores s WHERE s.scope_id = r.scope_id AND s.store = c.store))
),
product_totals AS (
    SELECT brand AS group_key, p.description AS group_label, sum(c.profit_net) AS profit_net,
           sum(c.revenue_net) AS revenue_net, sum(sales_quantity)::BIGINT AS units_sold,
           CASE WHEN sum(c.revenue_net) >= 0.005
                THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
    FROM counted c JOIN products p USING (brand)
    GROUP BY ALL
),
vendor_totals AS (
    SELECT vendor_no AS group_key, v.vendor_name AS group_label, sum(c.profit_net) AS profit_net,
           sum(c.revenue_net) AS revenue_net, sum(sales_quantity)::BIGINT AS units_sold,
           CASE WHEN sum(c.revenue_net) >= 0.005
                THEN 100 * sum(c.profit_net) / sum(c.revenue_net) END AS margin_net_pct
    FROM counted c JOIN vendors v USING (vendor_no)
    GROUP BY ALL
)
