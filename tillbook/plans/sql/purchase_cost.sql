SELECT * FROM item_cost
