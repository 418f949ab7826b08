SELECT inventory_id, store, brand, vendor_no, sales_date, sales_quantity, revenue_net, profit_net
FROM scoped
WHERE scope_id = (SELECT min(scope_id) FROM report_scopes) AND NOT is_anomalous_zero_price AND NOT is_cost_missing
