"""Small synthetic test tables covering the edge cases that the store's constraints allow.

Values are sampled from short lists, so ties and boundary values are common. The data is skewed:
one medicine, inventory row and offer each account for about a third of their tables. IDs require
64 bits, and the text is deliberately malformed.
"""

import csv
import io
import random
from datetime import timedelta

from rxshelf.functions.dates import SEASON_MONTHS, SEASONS
from rxshelf.sources.catalog_csv import CSV_HEADER
from tests.support import day, hours_after_midnight

_NAMES = [
    "Zol Forte",
    " zol  FORTE",
    "Zoll Forte",
    "Zolla Forte",
    "Zollax Fort",
    "Zollax Forte",
    "Ozl Forte",
    "Zo😀 Forte",
    'Say "when", 5\\mg\\',
    "two\nlines\r\nand\ra half ",
    "NA",
    "",
    "x" * 1100,
]
_MANUFACTURERS = ["Élan Labs", "Élan Labs", "ÉLAN  LABS", "Brix, Ltd", "", None]
_PACK_SIZES = [
    "strip of 10 tabs",
    "strip of 10 tabs",
    "Strip of 2.5 tabs",
    "0 ml",
    "loose",
    None,
]
_PRIMARY_COMPOSITIONS = [
    "Amox (5mg)",
    "Amox (5mg)",
    "amox  (5mg) ",
    "Béta (1mg) (x)",
    "Gamma",
    " (1mg)",
    " ",
    None,
]
_SECONDARY_COMPOSITIONS = [None, None, None, "", "AMOX (9mg)"]
_PRICES = [
    10.0,
    10.0,
    12.5,
    30.0,
    0.125,
    2.675,
    0.00004,
    99.99,
    27175.5,
    0.0,
    -3.5,
    None,
]
_WAREHOUSES = ["North", "North", "north", "North ", "Süd/Ost=1%", "007", "NA", ""]
_SUPPLIERS = ["Acme", "Acme", "ACME", "Bell & Co", "Ćar", "Dox", "😀", "ｚ", ""]
_EXPIRY_DAYS = [-400, -1, 0, 1, 2, 30, 31, 60, 61, 90, 91, 180, 181, 26_000]
_RAW_PRICES = [
    "10",
    " 1.25e+1 ",
    "-3",
    ".5",
    "7.",
    "+2",
    "-0",
    "1e999",
    "12d",
    "₹12",
    "1,200",
]
_RAW_PRICES += ["\t4", "0x10", "Infinity", "NaN", "N/A", "٣", ""]
_RAW_FLAGS = ["TRUE", "tRue", " TRUE", "FALSE", "false", "1", "yes", "NULL", ""]
_INVALID_DATES = ["2026-02-30", "2026-6-3", "03/06/2026", "0000-01-01", ""]
_INVALID_DATES += ["2026-06-03 ", "2026-06-03\n"]
_MALFORMED_CSV_LINES = [
    "",
    " ",
    CSV_HEADER,
    ",",
    "71",
    "72,Short",
    "072,Short,NA",
    '"73","Quoted ""twice""",1',
    '74,"NA"',
    '75,"cut off',
    '76,stray"quote',
    '77,"closed" too early',
    "78,Long,1,TRUE,a,b,c,d,e,",
    "-79,Negative",
    " 80,Padded",
    "1234567890123456789,Too many digits",
    "81,One way",
    "81,Other way",
    "81,One way",
    "82,Zero,0",
    "82,Zero,-0.0",
    '83,"' + '""x' * 3000 + '"',
    "85" + ',""' * 5000,
    "#84,Not a comment",
]
_BULK_ORDERS = [
    {"transaction_id": -units, "medicine_id": 0, "quantity_sold": units}
    for units in (20, 21, 900)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    removed_ids = [None, 999, *generator.medicine_ids[:9:3]]
    return {
        "medicines": [
            generator.medicine() | {"medicine_id": key}
            for key in generator.medicine_ids
        ],
        "inventory": [
            generator.stock() | {"inventory_id": _make_sparse_id(n)} for n in range(240)
        ],
        "sales_transactions": [
            *(
                generator.sale() | {"transaction_id": _make_sparse_id(n)}
                for n in range(2400)
            ),
            *_BULK_ORDERS,
        ],
        "suppliers": [
            generator.offer() | {"supplier_id": _make_sparse_id(n)} for n in range(120)
        ],
        "catalog_lines": [{"csv_line": line} for line in generator.catalog_lines()],
        "catalog_feed": generator.feed(generator.catalog_change, "changed_at", 150),
        "sales_feed": generator.feed(generator.sent_sale, "received_at", 900),
        "stock_feed": generator.feed(generator.count, "counted_at", 400),
        "offer_feed": generator.feed(generator.quote, "quoted_at", 240),
        "medicine_removals": [{"medicine_id": key} for key in removed_ids * 2],
        "sale_warehouses": [
            {
                "transaction_id": _make_sparse_id(n),
                "warehouse_location": generator.hot_or_any(_WAREHOUSES),
            }
            for n in range(50, 2450)
        ],
        "freight_rates": [
            generator.rate() | {"rate_id": _make_sparse_id(n)} for n in range(70)
        ],
    }


def _make_sparse_id(index: int) -> int:
    """Return a non-contiguous ID. Odd indexes give IDs that exceed double precision."""
    return index * 3 + index % 2 * 2**59


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.medicine_ids = [_make_sparse_id(index) for index in range(60)]

    def hot_or_any(self, options: list):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def medicine(self) -> dict:
        return {
            "name": self.choice(_NAMES),
            "price_inr": self.choice(_PRICES),
            "is_discontinued": self.random() < 0.15,
            "manufacturer_name": self.hot_or_any(_MANUFACTURERS),
            "type": self.choice(["allopathy", None]),
            "pack_size_label": self.hot_or_any(_PACK_SIZES),
            "short_composition1": self.hot_or_any(_PRIMARY_COMPOSITIONS),
            "short_composition2": self.choice(_SECONDARY_COMPOSITIONS),
        }

    def stock(self) -> dict:
        return {
            "medicine_id": self.hot_or_any(
                self.medicine_ids[:1] + self.medicine_ids[4:]
            ),
            "stock_quantity": self.choice([0, 1, 5, 9, 10, 11, 20, 21, 40, 1000]),
            "reorder_level": self.choice([0, 5, 10, 10, 20]),
            "last_restocked_date": self.choice([day(-3), None]),
            "expiry_date": day(self.choice(_EXPIRY_DAYS)),
            "warehouse_location": self.choice(_WAREHOUSES),
        }

    def sale(self) -> dict:
        boundary_age = self.choice([90, 91, 364, 365, 700])
        age = self.choice([self.randint(-10, 40), self.randint(-10, 380), boundary_age])
        season = next(
            name for name, months in SEASON_MONTHS.items() if day(-age).month in months
        )
        return {
            "medicine_id": self.hot_or_any(self.medicine_ids[: self.randint(1, 50)]),
            "quantity_sold": self.choice([1, 1, 1, 2, 2, 3, 4, 12]),
            "sale_date": day(-age),
            "season": season if self.random() < 0.97 else self.choice(SEASONS),
        }

    def offer(self) -> dict:
        return {
            "supplier_name": self.choice(_SUPPLIERS),
            "medicine_id": self.hot_or_any(self.medicine_ids),
            "lead_time_days": self.choice([0, 1, 3, 3, 14, 29, 365, 366]),
            "unit_cost": self.choice([0.0, 0.125, 1.005, 4.0, 4.0, 6.5, 20.0, 3e7]),
        }

    def rate(self) -> dict:
        return {
            "from_warehouse": self.hot_or_any(_WAREHOUSES[:-1]),
            "to_warehouse": self.choice(_WAREHOUSES),
            "transit_days": self.choice([0, 1, 2, 3, 3, 14, 400]),
            "freight_per_unit": self.choice([0.0, 0.1, 0.125, 0.7, 0.8, 2.0, 4.0, 3e7]),
        }

    def catalog_change(self) -> dict:
        fields = self.medicine() | {"is_discontinued": self.choice(_RAW_FLAGS)}
        del fields["price_inr"]
        medicine_id = self.hot_or_any([*self.medicine_ids, 901, 902])
        return fields | {"id": medicine_id, "price": self.choice(_RAW_PRICES)}

    def catalog_lines(self) -> list[str]:
        lines = list(_MALFORMED_CSV_LINES) * 2
        for key in self.medicine_ids[:-5]:
            name, _, _, *text_fields = self.medicine().values()
            fields = [
                key,
                name,
                self.choice(_RAW_PRICES),
                self.choice(_RAW_FLAGS),
                *text_fields,
            ]
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(fields)
            lines += [
                buffer.getvalue().replace("\r", "").replace("\n", "")
            ] * self.choice([1, 1, 3])
        return self.sample(lines, len(lines))

    def sent_sale(self) -> dict:
        sale_date = day(self.choice([1, 1, 2, 3, 4, 0, -87, -89, 30])).isoformat()
        return {
            "transaction_id": _make_sparse_id(self.hot_or_any(range(2900, 2350, -1))),
            "medicine_id": self.hot_or_any([*self.medicine_ids[::2], 999]),
            "quantity_sold": self.choice([1, 1, 1, 2, 5, 10, 30, 0, -1]),
            "sale_date": (
                sale_date if self.random() < 0.9 else self.choice(_INVALID_DATES)
            ),
        }

    def count(self) -> dict:
        faults = [
            {"stock_quantity": -1},
            {"reorder_level": -1},
            {"medicine_id": 999},
            *[{}] * 30,
        ]
        inventory_id = _make_sparse_id(self.hot_or_any(range(200, 260)))
        return self.stock() | {"inventory_id": inventory_id} | self.choice(faults)

    def quote(self) -> dict:
        faults = [{"unit_cost": float(text)} for text in ("nan", "inf", "-1")]
        faults += [{"lead_time_days": -1}, {"medicine_id": 999}, *[{}] * 80]
        hot_key_offer = {"supplier_name": "Acme", "medicine_id": 0, "lead_time_days": 3}
        hot_key_offer["unit_cost"] = self.choice([4.0, 5.0])
        offer = hot_key_offer if self.random() < 1 / 3 else self.offer()
        return (
            offer
            | self.choice(faults)
            | {"batch_id": _make_sparse_id(self.randrange(50))}
        )

    def feed(self, make_payload, time_column: str, n_messages: int) -> list[dict]:
        """Generate out-of-order messages with null fields, duplicates and many tied timestamps."""
        messages = []
        for index in range(n_messages):
            fields = make_payload()
            if self.random() < 0.06:
                fields[self.choice([name for name in fields if name != "batch_id"])] = (
                    None
                )
            jitter = timedelta(microseconds=self.choice([-1, 0, 0, 1]))
            timestamp = hours_after_midnight(self.randrange(0, 100, 4)) + jitter
            message = fields | {
                "message_id": _make_sparse_id(index),
                time_column: timestamp,
            }
            messages += [message] * self.choice([1, 1, 1, 2])
        return self.sample(messages, len(messages))
