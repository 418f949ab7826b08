WITH latest AS (
    SELECT inventory_id, max(receiving_date) AS last_received FROM bought WHERE quantity > 0 GROUP BY inventory_id
)
SELECT *, (
    SELECT max(purchase_price)
    FROM bought b
    WHERE b.inventory_id = i.inventory_id AND quantity > 0 AND receiving_date = last_received
) AS last_price
FROM item_cost i JOIN latest USING (inventory_id)
