WITH shares AS (
    SELECT inventory_id, quantity, purchase_price,
           (SELECT sum(freight) FROM invoices i WHERE i.po_number = b.po_number)
               * quantity / sum(quantity) OVER (PARTITION BY po_number) AS share
    FROM bought b
    WHERE quantity > 0
)
SELECT inventory_id, sum(quantity)::BIGINT AS total_quantity, coalesce(sum(purchase_price * quantity), 0) AS goods_cost,
       coalesce(sum(share), 0) AS freight, (goods_cost + freight) / total_quantity AS landed_unit_cost
FROM shares
WHERE inventory_id IS NOT NULL
GROUP BY inventory_id
