"""Generate a small synthetic test dataset that combines many data quality issues.

Nullable columns are frequently null, rows are duplicated, IDs are zero, negative or very large, strings have
whitespace padding, and the data is skewed so that one item accounts for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests import rows
from tillbook.sources.schemas import SOURCE_SCHEMAS

_STORES = [1, 2, 3, 4, 5, 0, -1, 2**40]
_BRANDS = [*range(100, 116), 0, -5, 2**40]
_VENDORS = [*range(10, 24), 0, -3]
_PRICES = [0.0, 4.99, 9.99, 9.99, 12.49, 12.49, 20.0, -1.0]
_QUANTITIES = [1, 1, 1, 2, 3, 12, 0, -1, -2]
_START_DATES = [
    date(2015, 12, 27),
    date(2016, 2, 24),
    date(2016, 6, 26),
    date(2016, 9, 27),
    date(2016, 12, 26),
]
_PADDING = [" ", "  ", "\t", "\xa0", "\u2003", " \u3000"]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    " None ",
    "NULL",
    "null",
    "none",
    "n/a",
    'say "hi", twice',
    "Ünï ~",
    "\U0001f377",
]
_BAD_VALUES = ["12,99", "1.5.", "2016", "2016-02-30", "1e3", "1d", "300", " ", "9" * 30]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(random.Random(seed))
    sources = {
        "retail_sales": generator.many(generator.sale, 900),
        "purchases": generator.many(generator.purchase, 150),
        "price_catalog": generator.many(generator.listing, 30),
        "beg_inv": generator.many(generator.stock, 60),
        "end_inv": generator.many(generator.stock, 90),
        "invoices": generator.many(generator.invoice, 60),
    }
    return {
        **sources,
        "sales_corrections": [
            row for delivery_id in range(25) for row in generator.delivery(delivery_id)
        ],
        "catalog_changes": generator.with_repeats(
            [generator.change(change_id) for change_id in range(60)]
        ),
        "csv_lines": [
            line
            for source, records in sources.items()
            for line in generator.files(source, records)
        ],
        "report_scopes": [generator.scope(scope_id) for scope_id in range(8)],
        "scope_stores": [
            {"scope_id": i // 3, "store": generator.pick([*_STORES, 99])}
            for i in range(12)
        ],
        "promotions": [generator.promotion(promotion_id) for promotion_id in range(40)],
        "promotion_stores": generator.with_repeats(
            [generator.promotion(i % 45) for i in range(120)]
        ),
    }


class _MessyDataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def item(self) -> tuple[int, int]:
        return (
            (1, 100)
            if self.chance.random() < 1 / 3
            else (self.pick(_STORES), self.pick(_BRANDS))
        )

    def day(self) -> date:
        return self.pick(_START_DATES) + timedelta(self.chance.randrange(10))

    def time(self) -> datetime:
        return datetime.fromisoformat(
            f"{self.pick(_START_DATES)}T{self.pick(['00:00', '23:59'])}"
        )

    def sale(self) -> dict:
        quantity = self.pick(_QUANTITIES)
        tax = round(quantity * self.pick([0.15, 0.9, -0.15]), 2)
        return rows.sale(
            *self.item(),
            quantity,
            self.pick(_PRICES),
            self.day(),
            tax,
            self.pick(_VENDORS),
        )

    def purchase(self) -> dict:
        receiving_date = self.day()
        ids = (self.chance.randrange(40), self.pick(_VENDORS))
        po_date = receiving_date - timedelta(self.chance.randrange(-2, 20))
        return rows.purchase(
            *self.item(),
            self.pick(_QUANTITIES),
            self.pick(_PRICES),
            receiving_date,
            *ids,
            po_date=po_date,
        )

    def listing(self) -> dict:
        prices = (self.pick(_PRICES), self.pick(_PRICES))
        vendor_name = f"v{self.chance.randrange(60)}"
        return rows.listing(
            self.pick(_BRANDS), *prices, self.pick(_VENDORS), vendor_name=vendor_name
        )

    def stock(self) -> dict:
        return rows.stock(
            *self.item(),
            self.pick(_QUANTITIES),
            self.pick(["ASH", "Éby", "ash"]),
            self.pick(_PRICES),
        )

    def invoice(self) -> dict:
        amounts = (self.pick(_QUANTITIES), self.pick(_PRICES))
        vendor = self.pick(_VENDORS)
        return rows.invoice(
            self.chance.randrange(5, 50),
            *amounts,
            self.day(),
            2.5,
            vendor,
            pay_date=self.day(),
        )

    def delivery(self, delivery_id: int) -> list[dict]:
        metadata = {"delivery_id": delivery_id, "delivered_at": self.time()}
        store_day = {
            "store": self.pick([1, 2, 77]),
            "sales_date": self.pick(_START_DATES),
        }
        return [
            {**row, **metadata}
            for row in self.many(lambda: {**self.sale(), **store_day}, 3)
        ]

    def change(self, change_id: int) -> dict:
        tombstone = rows.change(
            change_id, self.time(), self.pick([*_BRANDS, 999]), deleted=True
        )
        return (
            tombstone
            if change_id % 5 == 0
            else {**self.soiled(self.listing()), **tombstone, "is_deleted": False}
        )

    def promotion(self, promotion_id: int) -> dict:
        store, brand = self.item()
        base_row = rows.promotion(
            promotion_id, self.day(), self.day(), brand, store, self.pick(_PRICES)
        )
        return {
            **self.soiled(base_row),
            "promotion_id": promotion_id,
            "is_cancelled": promotion_id % 6 == 0,
        }

    def scope(self, scope_id: int) -> dict:
        date_from, date_to = sorted([self.day(), self.day()], reverse=scope_id == 7)
        return {
            "scope_id": scope_id,
            "date_from": date_from,
            "date_to": date_to if scope_id % 3 else None,
        }

    def files(self, source: str, records: list[dict]) -> list[dict]:
        line_rows = []
        for error_type in (
            "none",
            "extra",
            "missing",
            "count",
            "value",
            "headless",
            "empty",
        ):
            columns = self.chance.sample(
                SOURCE_SCHEMAS[source].names, len(SOURCE_SCHEMAS[source])
            )
            columns = {"extra": [*columns, "note"], "missing": columns[1:]}.get(
                error_type, columns
            )
            sampled_rows = (
                [] if error_type == "empty" else self.chance.sample(records, 12)
            )
            if error_type == "value":
                sampled_rows = [
                    {**row, self.pick(columns): self.pick(_BAD_VALUES)}
                    for row in sampled_rows
                ]
            lines = rows.make_csv_lines(source, sampled_rows, columns)
            lines += [f"{lines[1]},", "", lines[0]] if error_type == "count" else []
            line_rows += rows.make_csv_line_rows(
                f"{source}_{error_type}.csv",
                lines,
                source,
                first_line=2 if error_type == "headless" else 1,
            )
        return line_rows

    def many(self, row_factory, n: int) -> list[dict]:
        return self.with_repeats([self.soiled(row_factory()) for _ in range(n)])

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + [row for row in records if self.chance.random() < 0.15]

    def soiled(self, row: dict) -> dict:
        if "classification" in row:
            row = {**row, "classification": self.pick([1, 1, 2, 2, 9])}
        return {column: self._soiled_value(value) for column, value in row.items()}

    def _soiled_value(self, value: object) -> object:
        random_draw = self.chance.random()
        if random_draw < 0.06:
            return None
        if isinstance(value, str) and random_draw < 0.12:
            return self.pick(_EDGE_CASE_STRINGS)
        if isinstance(value, str) and random_draw < 0.25:
            return self.pick(["", *_PADDING]) + value + self.pick(["", *_PADDING])
        return value
