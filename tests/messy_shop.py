"""Generate a small synthetic dataset of schema-conforming tables with dirty values and edge cases."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StructType,
)

from shelfwright.schema import (
    ATTRIBUTE_COLUMNS,
    CATALOG_SCHEMA,
    CATEGORY_COLUMNS,
    FEED_COLUMNS,
)
from tests.support import Record, make_category_rows, day, write_tables

_TEXTS = [
    None,
    "",
    " ",
    "0",
    "NA",
    "a,b",
    "Wool",
    "wool ",
    "WOOL",
    "é 🧵",
    'say "hi"',
    "two\r\nlines",
    "back\\slash",
]
_NAMES = [None, "", " ", "Shoes", "Boots", "Shoes > Boots", "Été", "Sale", "Hats"]
_WORDS = ["red", "Red", "wool", "boot", "écru", "42", "限定", "tall"]
_PRICES = [
    "10",
    "10.0",
    " 12.5 ",
    "1e1",
    ".5",
    "7.",
    "19.99",
    "20",
    "250",
    "0",
    "-3",
] * 4
_PRICES += [None, "", "49,90", "$40", "NaN", "1e999", "1,200.50"]
_STOCKS = ["5", "+1", " 007 ", "0", "-2", "9999999999"] * 6 + [
    None,
    "",
    "3.0",
    "12+",
    "1,200",
]
_SIZES = [None, "", "1:S,2:M", "One Size", "a:b:c", "1:", "1:S,", "1:S,M", "1: S, 2:M"]
_DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "31/12/2023",
    "2024-05-01T10:00:00+02:00",
    "soon",
]
_BARCODES = [
    None,
    None,
    "",
    "4006381333931",
    "04006381333931",
    "4006381333932",
    "96385074",
    "12345",
]
_FEED_DAYS = [3, 4, 7, 9, 10, 11, 17]
_CLEAN_DAYS = [4, 9, 11]
_VALID_CODES = [str(code) for code in range(10, 40)]
_INVALID_CODES = ["", "1", "40", "41", "50", "51", "52", "60", "99", " 11"]


def write_messy_shop(folder: Path, seed: int = 7) -> Path:
    """Write all input tables. Each product table is skewed, with about a third of its rows on one hot key."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        category_feed=_assign_positions(rng, _random_category_tree(rng)),
        prior_categories=_assign_positions(
            rng,
            _random_category_tree(rng)[3:] + make_category_rows([("77", "Gone", "10")]),
        ),
        product_feed=_assign_positions(
            rng, [_random_feed_row(rng) for _ in range(240)]
        ),
        feed_history=[
            row
            for feed_day in _FEED_DAYS
            for row in _random_archived_feed(rng, feed_day)
        ],
        feed_files=_random_feed_files(rng),
        stored_catalog=_assign_positions(
            rng, [_random_product(rng) for _ in range(240)], "row_no"
        ),
        product_json=_assign_positions(
            rng, [{"payload": _random_payload(rng)} for _ in range(120)]
        ),
        mapping_profiles=[
            {"profile": "empty"},
            {
                "profile": "twice",
                "tags": "sizes,sizes",
                "attributes_key": "productCode,sap_upper,sap_upper",
            },
            {
                "profile": "flags",
                "attributes_key": "summary",
                "attributes_indexable": "summary,nope",
                "materials": "",
            },
            {"profile": "case", "tags": "SUMMARY"},
            {"profile": "not a cell", "materials": "line_no"},
        ],
    )


def _assign_positions(
    rng: random.Random, rows: list[Record], column: str = "line_no"
) -> list[Record]:
    """Assign each row a unique position. Positions have gaps, may be negative and do not follow row order."""
    return [
        {column: position, **row}
        for position, row in zip(rng.sample(range(-50, 100_000), len(rows)), rows)
    ]


def _random_category_tree(rng: random.Random) -> list[Record]:
    def choose_parent(index: int) -> str:
        if index < 3:
            return "1"
        return _VALID_CODES[index - 1 if index > 18 else rng.randrange(index)]

    valid_nodes = [
        (code, rng.choice(_NAMES), choose_parent(index))
        for index, code in enumerate(_VALID_CODES)
        for _ in "ab"
    ]
    edge_cases = [
        ("1", "Root", None),
        ("40", "Lost", "99"),
        ("41", "Below", "40"),
        ("60", "Self", "60"),
    ]
    edge_cases += [
        ("50", "A", "51"),
        ("51", "B", "50"),
        ("52", "C", "51"),
        ("010", "Zero", "10"),
    ]
    return make_category_rows(valid_nodes + edge_cases)


def _random_key(rng: random.Random, key_limit: int, clean: bool = False) -> str:
    key = 7 if rng.random() < 1 / 3 else rng.randrange(-3, key_limit)
    valid_keys = [str(key)] * 12 + [f"{key:04d}", f" {key:+d} ", str(2**63 - 1)]
    return rng.choice(
        valid_keys if clean else [*valid_keys, "", f"A{key}", f"{key}.0", str(2**63)]
    )


def _random_feed_row(
    rng: random.Random, key_limit: int = 150, clean: bool = False
) -> Record:
    def sample_category_codes() -> str:
        candidates = _VALID_CODES + ["10"] * 30 + ([] if clean else _INVALID_CODES)
        return ",".join(rng.choices(candidates, k=rng.choice([1, 1, 1, 2, 3])))

    return {
        **{
            column: rng.choice(_TEXTS)
            for column in ("description", "prod_categ", *ATTRIBUTE_COLUMNS)
        },
        "productCode": _random_key(rng, key_limit, clean) or None,
        "summary": (
            " ".join(rng.choices(_WORDS, k=rng.randrange(6)))
            if key_limit > 50
            else rng.choice([None, ""])
        ),
        "category": rng.choice(
            [
                sample_category_codes(),
                sample_category_codes(),
                sample_category_codes(),
                "",
                None,
            ]
        ),
        "categoryGallery": sample_category_codes(),
        "salePrice": rng.choice(_PRICES[:4] if clean else _PRICES),
        "listPrice": rng.choice(_PRICES[:9] if clean else _PRICES),
        "inventory": rng.choice(_STOCKS[:6] if clean else _STOCKS),
        "product_global_url": rng.choice([None, "", *[f"x/{rng.randrange(90)}"] * 6]),
        "main_sq_gy_800X800": rng.choice([None, "", *[f"x/{rng.randrange(90)}"] * 6]),
        "sizes": rng.choice(_SIZES),
        "date_published": rng.choice(_DATES),
    }


def _random_archived_feed(rng: random.Random, feed_day: int) -> list[Record]:
    start = datetime(2025, 3, feed_day, 2, 10, tzinfo=UTC)
    delays = [
        timedelta(minutes=minutes) for minutes in (0, 30, 60.001, 200, 24 * 60, 3000)
    ]
    rows = [
        {"feed_date": day(feed_day), "received_at": start + rng.choice(delays), **row}
        for row in _assign_positions(
            rng, [_random_feed_row(rng, 30, feed_day in _CLEAN_DAYS) for _ in range(50)]
        )
    ]
    return rows + rng.choices(rows, k=10)


def _random_feed_files(rng: random.Random) -> list[Record]:
    def make_csv_file(
        kind: str, columns: tuple[str, ...], rows: list[Record]
    ) -> Record:
        header = rng.sample([*columns, "extra"], len(columns) + 1)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        )
        writer.writerow(header)
        writer.writerows(
            [row.get(column) for column in header][: rng.choice([None] * 9 + [-1])]
            for row in rows
        )
        return {
            "kind": kind,
            "file_name": "same.csv",
            "content": buffer.getvalue().rstrip("\r\n"),
        }

    tree = _random_category_tree(rng)
    files = [
        make_csv_file("categories", CATEGORY_COLUMNS, part)
        for part in (tree[::2], tree[1::2])
    ]
    files += [
        make_csv_file(
            "products", FEED_COLUMNS, [_random_feed_row(rng) for _ in range(size)]
        )
        for size in (0, 5, 30, 120)
    ]
    return [
        {"file_id": file_id, **file}
        for file_id, file in zip((10, -2, 3, 200, -30, 9, 11), [*files, files[3]])
    ]


def _random_value(rng: random.Random, data_type: DataType) -> Any:
    if rng.random() < 0.15:
        return None
    if isinstance(data_type, StructType):
        return {field.name: _random_value(rng, field.dataType) for field in data_type}
    if isinstance(data_type, ArrayType):
        return [
            _random_value(rng, data_type.elementType) for _ in range(rng.randrange(4))
        ]
    values_by_type = {
        LongType: [0, 3, -1],
        DoubleType: [0.0, 10.0, 12.5, -1.0],
        BooleanType: [True, True, False],
    }
    return rng.choice(values_by_type.get(type(data_type), _TEXTS))


def _random_product(rng: random.Random) -> Record:
    fields = {
        field.name: _random_value(rng, field.dataType) for field in CATALOG_SCHEMA
    }
    if fields["attributes"]:
        fields["attributes"].append(
            {
                "key": "style",
                "value": {"text": rng.choices(_WORDS, k=3), "indexable": True},
            }
        )
    return {
        **fields,
        "id": _random_key(rng, 200),
        "title": " ".join(rng.choices(_WORDS, k=rng.randrange(6))),
        "gtin": rng.choice(_BARCODES),
        "categories": rng.choice(
            [None, [], ["Shoes"], ["Shoes", "Shoes"], rng.choices(_NAMES, k=2)]
        ),
        "availability": rng.choice(
            ["IN_STOCK", "IN_STOCK", "OUT_OF_STOCK", "OUT_OF_STOCK", "PREORDER", None]
        ),
        "images": rng.choice([None, [], [{"uri": ""}], [{"uri": "x/1", "height": 5}]]),
    }


def _random_payload(rng: random.Random) -> str:
    product = {
        name: value
        for name, value in _random_product(rng).items()
        if rng.random() < 0.95
    }
    corruptions = [
        {"id": 12},
        {"title": None},
        {"images": [None]},
        {"images": [{}]},
        {"availableQuantity": "3"},
        {"ID": 1},
    ]
    payload = json.dumps(
        {**product, **rng.choice([{}] * 12 + corruptions)},
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [payload] * 16 + ["", payload[:-9], f"[{payload}]", f"{payload} x"]
    )
