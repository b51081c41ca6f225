"""Synthetic input tables that cover the edge cases their schemas allow.

All values, including the deliberately corrupted ones, are synthetic test data. They are drawn
from very small ranges so that duplicates, ties and conflicts are common.
"""

from datetime import timedelta
from random import Random

from tests.support import SALES_CSV_HEADER, parse_utc, sale

SELLER_IDS = [1, 2, 3, 4, 5, 6, 7, 30_000_000_001]
PERIODS = [
    (2024, 10),
    (2024, 11),
    (2024, 12),
    *((2025, month) for month in range(1, 13)),
]

EDGE_CASE_VALUES = {
    "order_id": [None, "", " A1", "A1 ", "a1", "Ä", "\U0001f600", "￮"],
    "product_id": [
        None,
        "",
        " 1",
        "1\t",
        "+2",
        "003",
        "-4",
        "1.0",
        "1e1",
        "x",
        "9" * 19,
        "\x011",
    ],
    "quantity": [
        None,
        "0",
        "-1",
        " 2 ",
        "+1",
        "01",
        "1.5",
        "2147483648",
        "2147483647",
        "٣",
    ],
    "amount": [
        *(
            None,
            "0",
            "-0.0",
            "-5",
            "NaN",
            "Infinity",
            "inf",
            "1e999",
            "1,5",
            "5d",
            "0x1p3",
            ".",
        ),
        *(
            "0.004",
            "0.005",
            "1.005",
            "2.675",
            " 1E+1 ",
            "10.",
            ".5",
            "+20",
            "123456789.125",
        ),
    ],
    "discount": [
        None,
        "",
        "NaN",
        "1e999",
        "-1e999",
        "-2.5",
        "5%",
        "-0.0",
        "999",
        " 1.5",
        "0.005",
    ],
    "status": [
        None,
        "",
        " Completed  ",
        "CANCELLED",
        "\tcompleted",
        "completed\xa0",
        "canceled",
    ],
    "sale_date": [
        *(
            None,
            "2025-02-29",
            "2024-02-29",
            "2025-1-3",
            " 2025-01-03",
            "2025-01-03\n",
            "2025",
        ),
        *(
            "2025-01-03 09:30:00",
            "0000-01-01",
            "0025-03-01",
            "1582-10-10",
            "1969-12-31",
        ),
        *(
            "2019-12-31",
            "2020-01-01",
            "2030-12-31",
            "2031-01-01",
            "2024-12-26",
            "2025-12-01",
        ),
    ],
}
NAMES = [
    None,
    "",
    "  ",
    "ana",
    " ANA ",
    "o'neil-x\ty  z",
    "ÇÃO ÉCO",
    "Unknown",
    "zed",
    'a, "b"',
]
STATES = [None, "", " sp", "SP ", "rj", "\tmg"]
VALID_CSV_LINE = "A1,1,1,10.00,,completed,2026-02-01"

LANDING_FILES = {
    "1_2026_02_sales.csv": f"{SALES_CSV_HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\n\n{SALES_CSV_HEADER}\nshort,1\n{VALID_CSV_LINE},surplus\n,,,",
    "1_2026_02_sales (1) [a]{b}+%41*?#.csv": f"\ufeff\r\n \r\n{SALES_CSV_HEADER}\r\n{VALID_CSV_LINE}\r\n\r\n",
    "002_2026_02_sales_é.csv": (
        '"note","sale_date",status,amount,quantity,product_id,order_id,Discount,_seller_id,a.b\n'
        '"one, two",2026-02-02, Completed ,"1,5",1,"",B1,3,99,x\n'
        f'{"long " * 5000},2026-01-31,pending,7.5,2,2,"B2",,,\n'
    ),
    "3_2026_02_sales.csv": f"{SALES_CSV_HEADER},coupon\n",
    "3_2026_01_sales.csv": f"{SALES_CSV_HEADER},\n{VALID_CSV_LINE},\n",
    "4_2026_02_sales.csv": "",
    "4_2026_01_sales.csv": "\ufeff",
    "4_2025_12_sales_late.csv": "\n\n\r\n\n\n",
    "5_2026_02_sales.csv": None,
    "6_2026_02_sales.csv": f"{SALES_CSV_HEADER.replace(',', ';')}\n",
    "6_2026_01_sales.csv": f"{SALES_CSV_HEADER.replace('amount', 'Amount')}\n{VALID_CSV_LINE}\n",
    "7_2026_02_sales.csv": f"{VALID_CSV_LINE}\n",
    "1_2025_01_sales.csv": f"{SALES_CSV_HEADER},unseen\n{VALID_CSV_LINE},x\n",
    "1_2025_02_sales.csv": "order_id\n",
    **dict.fromkeys(
        [
            *(
                "1_2026_13_sales.csv",
                "1_2026_00_sales.csv",
                "1_2026_2_sales.csv",
                "notes.txt",
            ),
            *(
                "1_2026_02_SALES.csv",
                "1_2026_02_sales.CSV",
                "x1_2026_02_sales.csv",
                "_hidden.csv",
            ),
            *(
                f"{'9' * 19}_2026_02_sales.csv",
                "٣_2026_02_sales.csv",
                ".1_2026_02_sales.csv",
            ),
            *("dim_seller.csv", "dim_product.csv"),
        ],
        f"{SALES_CSV_HEADER}\n{VALID_CSV_LINE}\n",
    ),
}

QUALITY_RULES = [
    ("enough", "row_count", None, 1.0, None),
    ("enough", "row_count", None, 1.0, None),
    ("too_many", "distinct_sellers", "<", 2.0, False),
    ("all_known", "registered_product_pct", "==", 100.0, None),
    ("some_late", "late_pct", "!=", 0.0, True),
    ("some_known", "registered_seller_pct", ">", 0.0, True),
    ("not_a_number", "cancel_pct", "<=", float("nan"), False),
    ("no_limit", "cancel_pct", "<=", float("inf"), True),
    ("no_threshold", "cancel_pct", "<=", None, False),
    ("mistyped", "row_count", "=", 1.0, False),
    ("wrong_case", "Row_Count", ">", 0.0, False),
    ("no_metric", None, ">", 0.0, False),
]


def _generate_bronze_rows(rng: Random, num_files: int, periods: list) -> list[dict]:
    rows = []
    for _ in range(num_files):
        seller_id = rng.choice([1, 1, *SELLER_IDS])
        year, month = period = rng.choice(periods)
        loaded_at = parse_utc("2025-10-05") + timedelta(hours=rng.randint(-40, 40))
        base_row = sale(
            None,
            seller_id,
            period,
            rng.choice(["", "_v2", " (1)"]),
            _bronze_ts=loaded_at,
        )
        metadata = {
            name: value for name, value in base_row.items() if name.startswith("_")
        }
        if rows and rng.random() < 0.5:
            start = rng.randrange(len(rows))
            rows += [
                {
                    **row,
                    **metadata,
                    "discount": rng.choice([None, "0", "1", row["discount"]]),
                }
                for row in rows[start : start + rng.randint(1, 12)]
            ]
        for _ in range(rng.choice([0, 1, 2, 8, 25])):
            row = base_row | {
                "order_id": f"A{rng.randint(1, 9)}",
                "product_id": str(rng.randint(1, 8)),
                "quantity": rng.choice("112"),
                "amount": rng.choice(["10", "10.00", "20", "0.004", "0.105"]),
                "discount": rng.choice([None, "0.00", "1.25"]),
                "status": rng.choice(
                    ["completed"] * 4 + ["cancelled", "pending", "refunded"]
                ),
                "sale_date": f"{year}-{month:02d}-{rng.choice([1, 2, 28]):02d}",
            }
            for name, values in EDGE_CASE_VALUES.items():
                if rng.random() < (
                    0.03 if name == "sale_date" and seller_id > 3 else 0.1
                ):
                    row[name] = rng.choice(values)
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_ledger_entries(rng: Random, bronze: list[dict]) -> list[tuple]:
    metadata_columns = [
        "_source_file",
        "_seller_id",
        "_ref_year",
        "_ref_month",
        "_bronze_ts",
    ]
    loads = [tuple(row[name] for name in metadata_columns) for row in bronze]
    entries = [
        (f"1_2025_0{month}_sales.csv", 1, 2025, month, 0, "2025-03-01T00:00:00")
        for month in (1, 2)
    ]
    for load in dict.fromkeys(loads):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            delay = timedelta(
                microseconds=rng.choice([-1, 0, 5, 600_000_000, 600_000_001])
            )
            processed_at = (load[-1] + delay).replace(tzinfo=None).isoformat()
            row_count = loads.count(load) + rng.choice([0, 0, 0, 1])
            entries.append(
                (*load[:-1], row_count, rng.choice([processed_at] * 9 + ["soon"]))
            )
    return entries


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice
    bronze = _generate_bronze_rows(rng, 170, PERIODS)
    corrections = [
        row
        | {
            "_bronze_ts": parse_utc("2026-02-01"),
            "status": pick([row["status"], "refunded"]),
        }
        for row in rng.sample([row for row in bronze if row["_ref_month"] == 9], 5)
    ]
    timestamps = [
        "2025-10-04T12:00:00",
        "2025-10-05T00:00:00.000000",
        "2025-10-05T00:00:00",
        "",
        "?",
    ]
    return {
        "bronze_sales": bronze,
        "bronze_increment": _generate_bronze_rows(rng, 6, [(2025, 12), (2026, 1)])
        + corrections,
        "landing_files": [
            (name, parse_utc(pick(["2026-03-05", "2026-03-06"])), content)
            for name, content in LANDING_FILES.items()
        ],
        "ingest_ledger": _generate_ledger_entries(rng, bronze),
        "rejected_files": [
            (
                pick(["", "/landing/", "/a/b/"]) + pick(bronze[:150])["_source_file"],
                pick(["read_error", "missing_required_columns"]),
                pick(timestamps),
            )
            for _ in range(60)
        ],
        "seller_register": [
            (pick([None, 1, 2, 3, 4, 9, SELLER_IDS[-1]]), pick(NAMES), pick(STATES))
            for _ in range(14)
        ],
        "product_register": [
            (
                pick([None, "x", "1", " 01", "2", "+3", "5", "6", "10"]),
                pick(NAMES),
                pick(NAMES),
            )
            for _ in range(20)
        ],
        "seller_updates": [
            (
                pick([None, 1, 2, 5, 6, 11]),
                pick(NAMES),
                pick(STATES),
                parse_utc(pick(timestamps[:2])),
            )
            for _ in range(14)
        ],
        "quality_rules": QUALITY_RULES,
    }
