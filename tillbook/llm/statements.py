"""Reference DuckDB queries over the raw tables, defining the expected output of two corpus jobs. Used only in tests."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles, len(shingles) AS n_shingles
    FROM worded
),
uses AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM uses a JOIN uses b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM paths JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets JOIN paths USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_LEAKS_SQL = r"""
WITH
items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_uses AS (
    SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT item_id, list_distinct([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS shingles
        FROM items
    )
),
document_uses AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM (
        SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words,
               unnest((SELECT list(DISTINCT width) FROM items)) AS width
        FROM documents
    )
),
leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM document_uses JOIN item_uses USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS max_containment,
       coalesce(list(item_id ORDER BY item_id) FILTER (containment > 0), []) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
