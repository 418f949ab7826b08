"""Sample dataset with seven sales lines covering every cost source, a return and a zero-price sale."""

from tests.rows import invoice, listing, purchase, sale, stock

SHOP_TABLES = {
    "retail_sales": [
        sale(1, 100, 2, 10.0, tax=1.0, vendor=10),
        sale(1, 100, 1, 10.0, tax=0.5, vendor=10),
        sale(2, 200, 5, 30.0, tax=7.5, vendor=20),
        sale(3, 300, 1, 5.0, tax=0.25, vendor=30),
        sale(1, 400, -1, 10.0, tax=-0.5, vendor=40),
        sale(1, 400, 2, 0.0, vendor=40),
        sale(4, 500, 1, 5.0, vendor=50),
    ],
    "purchases": [
        purchase(1, 100, 10, 6.0),
        purchase(1, 100, 5, 8.0),
        purchase(2, 200, 3, 20.0),
        purchase(1, 400, 5, 7.0),
    ],
    "price_catalog": [
        listing(100, 7.0),
        listing(200, 22.0),
        listing(300, 3.0),
        listing(400, 7.5),
    ],
    "beg_inv": [
        stock(1, 100, city="A"),
        stock(2, 200, city="B"),
        stock(3, 300, city="C"),
    ],
    "end_inv": [
        stock(1, 100, city="A"),
        stock(2, 200, city="B"),
        stock(3, 300, city="C"),
        stock(4, 500, city="D"),
    ],
    "invoices": [invoice()],
}
