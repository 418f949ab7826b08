SELECT store,
       CASE WHEN month IS NULL THEN 'outside_calendar'
            WHEN is_anomalous_zero_price THEN 'zero_price'
            WHEN is_anomalous_zero_price IS NULL OR inventory_id IS NULL THEN 'unknown_flag'
            WHEN cost_unit IS NULL THEN 'cost_missing'
            WHEN NOT EXISTS (SELECT 1 FROM price_catalog p WHERE p.brand = costed.brand) THEN 'no_product'
            WHEN vendor_no IS NULL THEN 'no_vendor'
            ELSE 'ranked' END AS reason,
       count(*) AS n_lines, sum(sales_dollars) AS revenue_gross
FROM costed
GROUP BY store, reason
