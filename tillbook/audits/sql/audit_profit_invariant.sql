SELECT store, count(*) AS n_checked,
       count(*) FILTER (profit_gross < profit_net - 0.000001 AND sales_quantity < 0) AS n_return_violations,
       count(*) FILTER (profit_gross < profit_net - 0.000001) - n_return_violations AS n_other_violations
FROM costed
WHERE NOT is_anomalous_zero_price AND cost_unit IS NOT NULL
GROUP BY store
