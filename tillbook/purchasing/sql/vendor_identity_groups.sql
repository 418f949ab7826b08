WITH RECURSIVE mentions AS (
    SELECT DISTINCT vendor_no, trim(regexp_replace(lower(vendor_name), '[\t-\r\x85\pZ]+', ' ', 'g')) AS name
    FROM (
        SELECT vendor_no, vendor_name FROM retail_sales
        UNION SELECT vendor_number, vendor_name FROM purchases
        UNION SELECT vendor_number, vendor_name FROM price_catalog
        UNION SELECT vendor_number, vendor_name FROM invoices
    )
    WHERE vendor_no IS NOT NULL
),
reach(vendor_no, other) AS (
    SELECT vendor_no, vendor_no FROM mentions
    UNION
    SELECT reach.vendor_no, b.vendor_no
    FROM reach JOIN mentions a ON a.vendor_no = reach.other JOIN mentions b ON a.name = b.name
    WHERE a.name NOT IN ('', 'none', 'null')
)
SELECT vendor_no, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY vendor_no
