-- DuckDB's levenshtein counts bytes, so one edit is spelled out in code points: some position of the
-- longer text can be dropped, or dropped from both, to make the two equal.
WITH listings AS (
    SELECT DISTINCT brand, regexp_replace(lower(COLUMNS('^(size|description)$')), '[\t-\r\x85\pZ]+', ' ', 'g') AS "\1"
    FROM listed
)
SELECT least(a.brand, b.brand) AS brand_a, greatest(a.brand, b.brand) AS brand_b,
       min((a.description <> b.description)::INTEGER) AS distance
FROM listings a
JOIN listings b
  ON a.size = b.size AND a.brand <> b.brand AND length(a.description) - length(b.description) IN (0, 1)
WHERE a.size <> '' AND b.description <> '' AND list_bool_or([
    a.description[:i - 1] = b.description[:i - 1]
    AND a.description[i + 1:] = b.description[i + 1 - length(a.description) + length(b.description):]
    FOR i IN range(1, length(a.description) + 1)
])
GROUP BY ALL
