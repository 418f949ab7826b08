SELECT vendor_number, c.date AS month_end, count(*) AS n_open,
       coalesce(sum(dollars) FILTER (c.date - invoice_date <= 30), 0) AS dollars_0_30,
       coalesce(sum(dollars) FILTER (c.date - invoice_date BETWEEN 31 AND 60), 0) AS dollars_31_60,
       coalesce(sum(dollars) FILTER (c.date - invoice_date > 60), 0) AS dollars_over_60
FROM invoices JOIN calendar c ON invoice_date <= c.date AND (pay_date IS NULL OR pay_date > c.date)
WHERE c.date = last_day(c.date) AND dollars IS NOT NULL
GROUP BY vendor_number, c.date
