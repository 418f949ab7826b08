SELECT *, coalesce(store_id::VARCHAR, 'None') || ' - ' || coalesce(city, 'None') AS store_label,
       (SELECT min(date) FROM calendar) AS min_date, (SELECT max(date) FROM calendar) AS max_date
FROM stores
ORDER BY store_id NULLS LAST
