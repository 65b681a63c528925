"""Generate small tables with frequent data quality issues and hot keys that hold a third of the rows.

All people, contact details and malformed records are synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from math import nan
from pathlib import Path

from tests.support import write_tables
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Na",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded\t",
    "𝔘ni",
]
EDGE_CASE_DATES = [
    None,
    "",
    "tbd",
    "2023-02-29",
    "2023-1-5",
    "2023-03-04 ",
    "2023-03-04\n",
    "2023-03-04 24:00:00",
    "2023-03-04T10:11",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31T23:59:59",
    "2262-01-01",
    "2011-12-30 12:00:00",
    "2022-01-01",
    "2024-01-01 12:00:00",
    "2024-01-02T00:00:01",
]
CITIES = [
    None,
    "",
    "\u3000",
    "o'vel-3rd",
    " O'VEL-3RD\xa0",
    "st. élan",
    "ЖОРВЕЛЬСК",
    "霧岬 east",
    "new\nport",
    "Pune",
]
SEGMENTS = [None, "", "Household", "\tHousehold ", "household", "Business"]
STATUSES = ["Delivered"] * 5 + [
    " delivered\u2003",
    "DELIVERED",
    "Returned",
    "returned ",
    "on-hold",
    "\t",
    "",
    None,
]
EMAILS = [
    None,
    "",
    "no at sign",
    "a@b.co.in",
    " pad@x.org",
    "end@x.org\n",
    "é_1@x.ORG",
    "É_1@X.org",
    "a@b.c",
]
EDGE_CASE_AMOUNTS = [None, nan, 0.0, -0.0, 0.005, -1.005, 50.0, 12345678.9]
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    "#N/A",
    "3.0",
    "1e1",
    " 7 ",
    "+2",
    ".5",
    "5.",
    "12,50",
    "two",
    "0x10",
    "1d",
    "Infinity",
    "2.5",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, edge_cases: list, default):
        return self.pick(edge_cases) if self.random.random() < 0.25 else default

    def key(self, prefix: str, count: int, hot_share: float = 1 / 3) -> str | None:
        if self.random.random() < hot_share:
            return f"{prefix}1"
        return self.pick(
            [None, "", f"{prefix.lower()}2", *(f"{prefix}{i}" for i in range(count))]
        )

    def moment(self, start: datetime, days: int) -> datetime:
        return start + timedelta(hours=6 * self.random.randrange(4 * days))

    def date_text(self) -> str | None:
        return self.sometimes(
            EDGE_CASE_DATES, str(self.moment(datetime(2022, 1, 1), 730).date())
        )

    def customer(self) -> tuple:
        contact_id = self.random.randrange(90)
        return (
            self.key("C", 70),
            self.sometimes(EDGE_CASE_TEXTS, self.pick(["Ada Vale", "Bo Lind"])),
            self.sometimes(EMAILS, f"user{contact_id}@example.org"),
            self.sometimes([None, "000", "-"], f"0{self.random.randrange(90)}"),
            self.pick(CITIES),
            self.pick(SEGMENTS),
            self.sometimes(
                [None, nan, -1.0, 0.0, 25.0, 25.5, 60.0, 120.0, 999.0],
                float(self.random.randint(18, 70)),
            ),
            self.date_text(),
        )

    def product(self) -> tuple:
        return (
            self.key("P", 30, hot_share=0.08),
            self.sometimes(EDGE_CASE_TEXTS, self.pick(['Nail 5"', "Lamp"])),
            self.pick([None, "", "Toys", "toys", "Garden", "Bags, Belts"]),
            self.pick([None, "", "NA", "Alder", "Birch", "Cedar"]),
            self.sometimes([None, nan, 0.0], self.random.randint(1, 400_000) / 100),
            self.sometimes(
                [None, nan, 0.0, -1.0, 200.0, 1000.0, 5000.0],
                self.random.randint(1, 600_000) / 100,
            ),
        )

    def order(self, id_count: int = 700) -> tuple:
        return (
            self.key("O", id_count),
            self.key("C", 80),
            self.key("P", 34),
            self.date_text(),
            self.sometimes([None, 0, -1, 100], self.random.randint(1, 9)),
            self.sometimes(
                [None, nan, -0.2, -0.0, 1.0, 1.75, 0.99995],
                self.random.randrange(45) / 100,
            ),
            self.sometimes(
                EDGE_CASE_AMOUNTS, round(self.random.lognormvariate(5, 1), 2)
            ),
            self.sometimes(EDGE_CASE_TEXTS, "Pune"),
            self.pick(STATUSES),
            self.pick([None, "", "App", "app", "Counter"]),
            self.pick([None, "Card", "Wallet"]),
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend non-contiguous row numbers that do not follow the storage order."""
        return [
            (row_no, *row)
            for row_no, row in zip(
                self.random.sample(range(-50, 5 * len(rows)), len(rows)), rows
            )
        ]

    def feed(self, rows: list[tuple]) -> list[tuple]:
        updates = self.numbered(
            [(*row, self.moment(datetime(2024, 1, 1), 12)) for row in rows]
        )
        return updates + self.random.sample(updates, len(updates) // 10)

    def csv_file(
        self, schema, generate_row, num_rows: int, header: list[str]
    ) -> list[str]:
        def format_record(fields: list) -> str:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        records = [""] * self.random.randrange(2) + [
            self.pick(["", "\ufeff"]) + format_record(header)
        ]
        for _ in range(num_rows):
            values = {
                field.name: (
                    value
                    if field.type == "string"
                    else self.sometimes(EDGE_CASE_NUMBERS, value)
                )
                for field, value in zip(schema.fields, generate_row())
            }
            fields = [values.pop(name, "note") for name in header]
            records.append(
                self.pick(
                    [format_record(fields)] * 12
                    + [
                        format_record(fields[:-2]),
                        format_record([*fields, ""]),
                        "",
                        " \t",
                    ]
                )
            )
        return records

    def csv_records(self) -> list[tuple]:
        header_overrides = {
            "big": {},
            "extras": {"orders": ORDERS.columns + ["clerk.note", "revenue", ""]},
            "no_channel": {
                "orders": [name for name in ORDERS.columns if name != "channel"]
            },
            "no_age": {
                "customers": [name for name in CUSTOMERS.columns if name != "age"]
            },
            "miscased": {
                "products": [
                    "Product_id",
                    " category",
                    "brand",
                    "cost_price",
                    "sell_price",
                ]
            },
            "no_products": {"products": None},
            "no_orders_yet": {},
        }
        records = [
            ("only_notes", "notes.txt", "a,b"),
            ("no_products", "products.csv", ""),
        ]
        file_specs = (
            (CUSTOMERS, self.customer, 15),
            (PRODUCTS, self.product, 15),
            (ORDERS, self.order, 40),
        )
        for folder, headers in header_overrides.items():
            for schema, generate_row, num_rows in file_specs:
                header = headers.get(
                    schema.name, self.random.sample(schema.columns, len(schema.columns))
                )
                num_rows = {
                    "big": 5 * num_rows,
                    "no_orders_yet": 0 if schema is ORDERS else num_rows,
                }.get(folder, num_rows)
                if header:
                    records += [
                        (folder, schema.file_name, text)
                        for text in self.csv_file(
                            schema, generate_row, num_rows, header
                        )
                    ]
        numbered_records = [(3 * i, *record) for i, record in enumerate(records)]
        return self.random.sample(numbered_records, len(numbered_records))


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        output_dir,
        raw_customers=generator.numbered([generator.customer() for _ in range(150)]),
        raw_products=generator.numbered([generator.product() for _ in range(50)]),
        raw_orders=generator.numbered(
            [
                (*generator.order(), generator.moment(datetime(2023, 10, 1), 95))
                for _ in range(1200)
            ]
        ),
        order_updates=generator.feed(
            [generator.order(id_count=800) for _ in range(400)]
        ),
        customer_updates=generator.feed([generator.customer() for _ in range(150)]),
        csv_records=generator.csv_records(),
    )
