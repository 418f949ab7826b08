SELECT store, date_trunc('month', sales_date)::DATE AS month_start, classification,
       coalesce(sum(sales_quantity * millilitres / 1000), 0) AS litres, coalesce(sum(excise_tax), 0) AS excise_tax,
       count(*) AS n_lines, count(*) - count(millilitres) AS n_unknown_volume
FROM (SELECT *, CASE WHEN regexp_full_match(volume, '\d+(\.\d+)?') THEN volume::DOUBLE END AS millilitres FROM sales)
GROUP BY ALL
