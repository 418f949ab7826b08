SELECT scope_id, figures.* EXCLUDE (scope_id)
FROM report_scopes
LEFT JOIN (
    SELECT scope_id,
           sum(CASE WHEN NOT is_anomalous_zero_price AND NOT is_cost_missing THEN revenue_net ELSE 0 END)
               AS total_revenue_net,
           sum(CASE WHEN NOT is_anomalous_zero_price AND NOT is_cost_missing THEN profit_net ELSE 0 END)
               AS total_profit_net,
           count(*) FILTER (is_return) AS n_returns, count(*) FILTER (is_anomalous_zero_price) AS n_anomalies,
           count(*) FILTER (is_cost_missing) AS n_cost_missing
    FROM scoped
    GROUP BY scope_id
) AS figures USING (scope_id)
