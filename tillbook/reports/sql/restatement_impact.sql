WITH sides AS (
    SELECT 'before' AS side, vendor_no, profit_net FROM counted
    UNION ALL
    SELECT 'after', vendor_no, sales_dollars - excise_tax - coalesce(cost_purch, cost_catalog) * sales_quantity
    FROM corrected LEFT JOIN item_cost USING (inventory_id) LEFT JOIN product_cost USING (brand)
    WHERE year(sales_date) = 2016 AND inventory_id IS NOT NULL AND coalesce(cost_purch, cost_catalog) IS NOT NULL
      AND NOT (sales_price = 0 AND sales_quantity > 0)
),
ranked AS (
    SELECT side, vendor_no, sum(profit_net) AS profit,
           row_number() OVER (PARTITION BY side ORDER BY round(profit, 4) DESC NULLS LAST, vendor_no) AS position
    FROM sides
    WHERE vendor_no IS NOT NULL
    GROUP BY side, vendor_no
)
SELECT vendor_no, b.profit AS profit_before, a.profit AS profit_after,
       b.position::INTEGER AS position_before, a.position::INTEGER AS position_after
FROM (FROM ranked WHERE side = 'before') b FULL JOIN (FROM ranked WHERE side = 'after') a USING (vendor_no)
