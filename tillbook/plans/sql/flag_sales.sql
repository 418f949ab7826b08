SELECT inventory_id, store, brand, description, size, sales_quantity, sales_dollars, sales_price, sales_date,
       volume, classification, excise_tax, vendor_no, vendor_name, is_return, is_anomalous_zero_price
FROM costed
