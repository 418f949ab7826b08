SELECT *, coalesce(store_id::VARCHAR, 'None') || ' - ' || coalesce(city, 'None') AS store_label
FROM stores
ORDER BY store_id NULLS LAST
