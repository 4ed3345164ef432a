"""Small synthetic shop datasets for tests. Any data quality issues are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schemas import SOURCE_TABLES, TABLES
from tillwise.sources.lookups import DEFAULT_FUNNEL_STEPS

Tables = dict[str, list[tuple]]


def at(moment: str) -> datetime:
    """Parse a string such as "01-31 23:59" as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{moment}")


def usd(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def write_parquet(path: Path, name: str, rows: list[tuple]) -> None:
    table = TABLES[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write(folder: Path, tables: Tables) -> str:
    """Write the tables to a source folder as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_clean_tables() -> Tables:
    """Build a dataset of six sessions and three orders that passes all checks and is small enough to verify by hand."""
    return {
        "website_sessions": [
            (1, at("01-01 23:50"), 1, 0, " Search ", "Brand", None, "Desktop", None),
            (2, at("01-01 10:00"), 2, 0, "search", "generic", None, "Desktop", None),
            (3, at("01-01 11:00"), 3, 0, "search", "generic", None, "Desktop", None),
            (4, at("01-02 00:05"), 1, 1, None, None, None, "Desktop", None),
            (5, at("01-10 09:00"), 4, 0, "social", None, None, "Desktop", None),
            (6, at("02-01 09:00"), 2, 1, "search", "generic", None, "Desktop", None),
        ],
        "website_pageviews": [
            (1, at("01-01 23:50"), 1, " /Home "),
            (2, at("01-01 23:50"), 1, "/products"),
            (3, at("01-01 23:59"), 1, "/thank-you"),
            (4, at("01-01 10:00"), 2, "/lander-1"),
            (5, at("01-01 11:00"), 3, "/home"),
            (6, at("01-01 11:01"), 3, "/the-alpha"),
            (7, at("01-02 00:05"), 4, "/cart"),
            (8, at("01-02 00:10"), 4, "/thank-you"),
            (9, at("01-10 09:00"), 5, "about"),
            (10, at("02-01 09:00"), 6, "/billing-2"),
            (11, at("02-01 09:05"), 6, "/thank-you"),
        ],
        "products": [
            (1, at("01-01"), " Alpha "),
            (2, at("01-01"), "Beta"),
            (3, at("01-01"), "Gamma"),
        ],
        "shop_orders": [
            (1, at("01-01 23:59"), 1, 1, 1, 2, usd(80), usd(30)),
            (2, at("01-02 00:10"), 4, 1, 2, 1, usd(30), usd(10)),
            (3, at("02-01 09:05"), 6, 2, 2, 1, usd(30), usd(10)),
        ],
        "order_items": [
            (1, at("01-01 23:59"), 1, 1, 1, usd(50), usd(20)),
            (2, at("01-01 23:59"), 1, 2, 0, usd(30), usd(10)),
            (3, at("01-02 00:10"), 2, 2, 1, usd(30), usd(10)),
            (4, at("02-01 09:05"), 3, 2, 1, usd(30), usd(10)),
        ],
        "order_item_refunds": [(1, at("01-05"), 2, 1, usd(30))],
        "funnel_steps": list(DEFAULT_FUNNEL_STEPS),
        "marketing_spend": [
            (1, at("01-01").date(), "SEARCH", "brand", usd(70)),
            (2, at("01-09").date(), "radio", None, usd(5)),
        ],
    }


def update_row(tables: Tables, name: str, key: int, **values) -> Tables:
    """Return a copy of the tables with `values` applied to the row of table `name` identified by `key`."""
    columns = TABLES[name].columns
    rows = [
        tuple((dict(zip(columns, row)) | values).values()) if row[0] == key else row
        for row in tables[name]
    ]
    return tables | {name: rows}


# Timestamps near New York DST transitions, month ends and model cutoffs.
ANCHOR_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    *map(
        at,
        [
            "01-10 02:30",
            "02-09 02:30",
            "03-03 02:30",
            "03-10 01:59",
            "03-10 02:30",
            "06-30 23:30",
            "09-30 23:59",
        ],
    ),
]
# Time offsets exactly at, and one microsecond past, the thresholds used by the reports.
OFFSETS = [
    timedelta(seconds=seconds, microseconds=micros)
    for seconds in (0, 0, 60, 1800, 86_400, 604_800, 2_592_000)
    for micros in (0, 0, 1)
]
TAGS = [
    None,
    None,
    "",
    " ",
    "NULL",
    "Search",
    " search\u3000",
    "search\t",
    "\u00a0ÉTÉ",
    "start",
    "木製",
    "～",
    "🧩",
]
URLS = [
    *[
        "/",
        " / ",
        "/?from=mail",
        "/Shop",
        "/shop#top?x",
        "/basket",
        "/de/basket",
        "/é🧩/basket",
        "/pay",
        "/pay/x/done",
    ],
    *["/a\\b", "/a.b", "/a\nb", "", "?", "shop", "\t/shop", "/" + "long" * 500],
]
FUNNEL_STEPS = [
    (10, "arrival", "/"),
    (20, "shop", "/shop"),
    (20, "browse", "/a\\b"),
    (30, "basket", "/basket"),
    (30, "basket", "/basket"),
    (30, "basket", "/__/basket"),
    (40, "pay", "/pay"),
    (50, "done", "/pay%/done"),
    (60, "never", "/Shop"),
]
AMOUNTS = [
    usd(amount)
    for amount in (0, 10, 10, 10.01, 10.02, 20.01, 0.05, -3.33, 99_999_999.99)
]


def make_edge_case_tables(seed: int = 1) -> Tables:
    """Build a dataset with ties, orphan rows, edge-case text and amounts, and skewed keys.

    Each skewed foreign key has one hot value that accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(
            [-2, 0, 2**62 + 1, *range(2**33, 2**33 + 3 * count - 9, 3)], count
        )

    def skewed_key(keys: list[int]) -> int:
        return rng.choices([keys[0], pick(keys), pick([404, 405])], [33, 62, 5])[0]

    def random_timestamp() -> datetime:
        return pick(ANCHOR_TIMESTAMPS) + pick(OFFSETS)

    def random_order() -> tuple:
        foreign_keys = (
            skewed_key(session_ids),
            skewed_key(user_ids),
            skewed_key(product_ids),
        )
        return (
            random_timestamp(),
            *foreign_keys,
            pick([0, 1, 2]),
            pick(AMOUNTS),
            pick(AMOUNTS),
        )

    user_ids = sample_ids(50)
    session_ids = sample_ids(150)
    product_ids = sample_ids(9)
    order_ids = sample_ids(120)
    item_ids = sample_ids(240)
    flags = [0, 0, 1, 1, 2, -1]
    product_names = [
        "Kite",
        " Kite\u00a0",
        "kite",
        'Vase, 14"',
        "",
        " ",
        "木製",
        "🧩",
        "～",
    ]
    burst_pageviews = [
        (
            key,
            at("03-10 01:59:30") + timedelta(seconds=3 * (key % 21)),
            7 + key // 21,
            "/",
        )
        for key in range(21, 61)
    ]
    changes = [
        (
            key,
            random_timestamp(),
            operation,
            skewed_key(order_ids),
            *[
                value if operation != "delete" and rng.random() < 0.9 else None
                for value in random_order()
            ],
        )
        for key, operation in zip(
            sample_ids(90), rng.choices(["insert", "update", "delete", "DELETE"], k=90)
        )
    ]
    tables = {
        "website_sessions": [
            (
                key,
                random_timestamp(),
                skewed_key(user_ids),
                pick(flags),
                *map(pick, [TAGS, TAGS[:3], TAGS, TAGS[:3], TAGS]),
            )
            for key in session_ids
        ],
        "website_pageviews": [
            (key, random_timestamp(), skewed_key(session_ids), pick(URLS))
            for key in sample_ids(700)
        ]
        + burst_pageviews,
        "products": [
            (key, random_timestamp(), name)
            for key, name in zip(product_ids, product_names)
        ],
        "shop_orders": [(key, *random_order()) for key in order_ids],
        "order_items": [
            (
                key,
                random_timestamp(),
                skewed_key(order_ids),
                skewed_key(product_ids),
                pick(flags),
                pick(AMOUNTS),
                pick(AMOUNTS),
            )
            for key in item_ids
        ],
        "order_item_refunds": [
            (
                key,
                random_timestamp(),
                skewed_key(item_ids),
                skewed_key(order_ids),
                pick(AMOUNTS),
            )
            for key in sample_ids(90)
        ],
        "funnel_steps": FUNNEL_STEPS,
        "order_changes": changes + changes[:20],
        "marketing_spend": [
            (
                key,
                random_timestamp().date(),
                pick(TAGS[2:]),
                pick(TAGS[:3]),
                pick(AMOUNTS),
            )
            for key in sample_ids(300)
        ],
    }
    return tables | {"export_lines": _make_corrupted_export(tables, rng)}


def csv_line(row: tuple) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or "," in text or '"' in text
            else text
        )

    return ",".join(map(format_field, row))


# Deliberately corrupt or borderline CSV fields.
MALFORMED_VALUES = [
    *[
        "",
        "",
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        "1,2",
        "007",
        '"7"',
        "-0",
        "+7",
        " 7",
        "7.",
        "7.125",
        "1e3",
        "40000",
        "٧",
    ],
    *[
        "9223372036854775808",
        "123456789",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
    ],
    *[
        "0001-01-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01",
    ],
]


def _make_corrupted_export(tables: Tables, rng: random.Random) -> list[tuple]:
    lines = [("notes", "notes.csv", 2, "of no known table")]
    for name, table in SOURCE_TABLES.items():
        records = [csv_line(row).replace("\n", " ") for row in tables[name]]
        corrupt_rows = [record.split(",") for record in rng.choices(records, k=80)]
        for fields in corrupt_rows:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_VALUES)
        records += [
            "",
            ",".join(table.columns),
            records[0][:-9],
            *map(",".join, corrupt_rows),
        ]
        rng.shuffle(records)
        for part, part_records in (("b", records[::2]), ("a", records[1::2])):
            numbered_lines = enumerate([",".join(table.columns), *part_records], 1)
            lines += [
                (name, f"{name}_{part}.csv", line_number, text)
                for line_number, text in numbered_lines
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
