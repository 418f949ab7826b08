WITH sold AS (
    SELECT vendor_no AS vendor_number, sum(revenue_net) AS revenue, sum(profit_net) AS profit FROM counted GROUP BY ALL
),
delivered AS (
    SELECT vendor_number, sum(dollars) AS goods,
           avg(receiving_date - po_date) FILTER (receiving_date >= po_date) AS mean_lead_days
    FROM purchases WHERE year(receiving_date) = 2016 GROUP BY ALL
),
billed AS (
    SELECT vendor_number, sum(freight) AS carriage FROM invoices WHERE year(invoice_date) = 2016 GROUP BY ALL
)
SELECT vendor_number, coalesce(revenue, 0) AS revenue_net, coalesce(profit, 0) AS profit_net,
       coalesce(goods, 0) AS goods_received, coalesce(carriage, 0) AS freight,
       profit_net - freight AS profit_after_freight, mean_lead_days
FROM sold FULL JOIN delivered USING (vendor_number) FULL JOIN billed USING (vendor_number)
WHERE vendor_number IS NOT NULL
