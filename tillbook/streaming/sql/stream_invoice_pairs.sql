SELECT p.po_number, p.store, p.brand, p.receiving_date, p.quantity, i.invoice_date, i.dollars AS invoice_dollars
FROM purchases p
JOIN invoices i ON p.po_number = i.po_number AND i.invoice_date - p.receiving_date BETWEEN 0 AND 30
