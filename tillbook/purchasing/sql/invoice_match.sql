WITH received AS (
    SELECT po_number, count(*) AS n, sum(quantity) AS quantity, sum(dollars) AS dollars FROM purchases GROUP BY ALL
),
billed AS (
    SELECT po_number, count(*) AS n, sum(i.quantity) AS quantity, sum(i.dollars) AS dollars,
           count(DISTINCT (i.invoice_date, i.quantity, i.dollars)) AS n_different
    FROM invoices i
    GROUP BY po_number
)
SELECT po_number, coalesce(r.n, 0) AS n_lines, coalesce(b.n, 0) AS n_invoices,
       coalesce(r.quantity, 0)::BIGINT AS received_quantity, coalesce(r.dollars, 0) AS received_dollars,
       coalesce(b.quantity, 0)::BIGINT AS billed_quantity, coalesce(b.dollars, 0) AS billed_dollars,
       CASE WHEN b.n IS NULL THEN 'no_invoice'
            WHEN r.n IS NULL THEN 'no_receipt'
            WHEN b.n_different < b.n THEN 'billed_twice'
            WHEN received_quantity <> billed_quantity THEN 'quantity_differs'
            WHEN abs(received_dollars - billed_dollars) > 0.005 THEN 'dollars_differ'
            ELSE 'matched' END AS status
FROM received r FULL JOIN billed b USING (po_number)
WHERE po_number IS NOT NULL
