SELECT source_name, file_name,
       CASE WHEN count(reason) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN count(reason) > 0 THEN 0 ELSE count(line_no) END AS n_rows,
       CASE WHEN count(reason) > 0 THEN 0 ELSE coalesce(sum(n_nulls), 0) END::BIGINT AS n_nulls,
       count(reason) AS n_bad
FROM (SELECT DISTINCT source_name, file_name FROM delivered_records)
LEFT JOIN delivered_lines USING (source_name, file_name)
GROUP BY source_name, file_name
