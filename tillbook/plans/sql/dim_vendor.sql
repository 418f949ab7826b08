SELECT * FROM vendors
