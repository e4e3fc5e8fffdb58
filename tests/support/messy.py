"""Generate small tables of dirty test data. All data is synthetic, including the malformed JSON.

Values are drawn from low-cardinality domains so that nulls, duplicates, conflicts, ties and boundary values occur
in every combination.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import make_export_rows

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "3",
    '"text"',
    "true",
    "[]",
    '[{"_id":{"$oid":"r1"}}]',
    '{"_id":{"$oid":"r1"}',
    '{"a":1} x',
    '{"a":1},',
    '{"a":1}]',
    '{"a":1}] x',
    '{"a":1},7]',
    '{"a":1},{"b":2}',
    '{"a":1}{"b":2}',
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":01}',
    '{"a":.5}',
    '{"a":1} // note',
    '{"a":"raw\ttab"}',
    r'{"a":"\x41"}',
    "[1",
    '\u00a0{"a":1}',
]

EDGE_CASE_VALUES = [
    *"null true false 0 -0 -0.0 1 -1 3.0 -2.5 1e2 -1E-2 0.0000001 100.0 1.005 -1.005 2147483647 2147483648".split(),
    *"-2147483649 99999999.994 99999999.995 123456789012345678901234567890 -1e999 [] {} [null] [[]] [-1]".split(),
    *(
        json.dumps(text, ensure_ascii=False)
        for text in [
            *[
                "",
                " ",
                "null",
                "true",
                "[]",
                "12",
                "007",
                "1.005",
                "-4.5",
                "1,5",
                "+3",
                "3.",
                "12\n",
                "食品 é",
            ],
            *[
                "-.5",
                "-5.",
                "-1e2",
                "-1_000",
                "-1__0",
                "-_1",
                "-5d",
                "-0.00",
                " -7 ",
                "\t-8\n",
                "- 9",
                "--1",
                "-",
            ],
            *[
                "-inf",
                "-InFinity",
                "-infinit",
                "-nan",
                "-0x10",
                "-1e",
                "a-1",
                "-1e-999",
                "\u00a0-3",
            ],
        ]
    ),
    r'"\u002d6"',
    r'"\u0020-6"',
    '{"a":{"b":[[{"c":-1},-2],{"d":"-3"}]},"a.b":-4,"":{"":-5}}',
    '{"a":-1,"a":1}',
    '{"a":' * 40 + "-1" + "}" * 40,
    "[" * 30 + '{"deep":"-2"}' + "]" * 30,
]

EDGE_CASE_MILLISECONDS = [
    *"0 -1 1.5 1e3 true false null [] {} 253402300799999 253402300800000 99999999999999999999".split(),
    *"-62135596800000 -62135596800001 -62135510400000 -62135510400001".split(),
    '"12"',
    '{"$numberLong":"12"}',
]

EDGE_CASE_IDS = [
    *[
        "null",
        '"r1"',
        "[]",
        "{}",
        '{"oid":"r1"}',
        '{"$OID":"r1"}',
        '{"$oid":"r1","more":1}',
    ],
    *(
        f'{{"$oid":{value}}}'
        for value in [
            "1",
            '"1"',
            "true",
            "null",
            '"null"',
            '""',
            '"R1"',
            "[]",
            '{"a":1}',
        ]
    ),
    r'{"\u0024oid":"r\u0031"}',
]

EDGE_CASE_KEYS = [
    "discount",
    "TaxAMOUNT",
    "listPrice",
    "quantity",
    "tags",
    "región",
    "a.b",
    "",
    "State",
    "lastLogin",
]

DATE_IDS = [
    *[
        20241101,
        20241102,
        20241120,
        20241130,
        20241131,
        20241200,
        20241201,
        20241001,
        20241002,
        20241031,
    ],
    *[
        20241100,
        20240101,
        20231231,
        20231101,
        20231031,
        20240229,
        20240230,
        20231301,
        19991231,
        2024111,
        0,
        -5,
    ],
]

# Noon UTC on 21 November and 1 December 2024, and the night daylight saving time starts in North America.
_BASE_TIMES = (1732190400000, 1733054400000, 1710036000000)


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    raw_tables = {
        "raw_users": generator.export_rows("users", generator.user_record, 150),
        "raw_brands": generator.export_rows("brands", generator.brand_record, 60),
        "raw_receipts": generator.export_rows(
            "receipts", generator.receipt_record, 200
        ),
    }
    landed_at = datetime(2024, 11, 22)
    expected_files = {
        "a/receipts.json": landed_at,
        "a/brands.json": None,
        "z/users.json": landed_at,
        "z/receipts.json": None,
    }
    receipts = generator.rows(generator.receipt, 420)
    items = generator.rows(generator.item, 1500)
    for i in range(40):
        receipts.append(generator.receipt() | generator.rescan(f"copy{i}"))
        barcodes = generator.sample(
            ["1", "2", "3", "4"], generator.choice([2, 3, 3, 4])
        )
        items += [
            generator.item() | {"receipt_id": f"copy{i}", "barcode": barcode}
            for barcode in barcodes
        ]
    return raw_tables | {
        "export_files": [
            {"file_path": path, "landed_at": timestamp}
            for path, timestamp in expected_files.items()
        ],
        "dim_user": generator.rows(generator.user, 60)
        + [{"user_id": "u0", "state": "CA"}] * 9,
        "dim_cpg": generator.rows(
            lambda: {
                "cpg_id": generator.id("c", 4),
                "name": generator.maybe("Mills", "mills", "É"),
            },
            5,
        ),
        "dim_brand": generator.rows(generator.brand, 24),
        "dim_date": generator.rows(generator.day, 30)
        + [{"date_id": 20241101}, {"date_id": 20241201}],
        "fact_receipt": receipts,
        "fact_receipt_item": items,
    }


class _RandomDataGenerator(Random):
    def maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def id(self, prefix: str, cardinality: int) -> str | None:
        return self.maybe(f"{prefix}{self.randrange(cardinality)}")

    def money(self, *amounts: str) -> Decimal | None:
        return self.maybe(*map(Decimal, amounts))

    def rows(self, row_factory, count: int) -> list[dict]:
        base_rows = [row_factory() for _ in range(count)]
        return base_rows + self.choices(base_rows, k=count // 6)

    def user(self) -> dict:
        six_months_ago = datetime(2024, 5, 21, 6)
        created_dates = [
            six_months_ago,
            six_months_ago - timedelta(microseconds=1),
            datetime(2023, 12, 31, 23, 59),
        ]
        return {
            "user_id": self.id("u", 45),
            "active": self.maybe(True, False),
            "created_date": self.maybe(
                *created_dates, datetime(2024, 11, 1), datetime(2030, 1, 1)
            ),
            "last_login": self.maybe(
                datetime(1970, 1, 1), datetime(2024, 11, 21, 12), datetime(2025, 1, 1)
            ),
            "role": self.maybe("shopper", "", "x" * 50, "x" * 50 + " "),
            "state": self.maybe("CA", "ca", "", "N/A", "é", "éa"),
        }

    def brand(self) -> dict:
        return {
            "brand_id": self.id("b", 16),
            "cpg_id": self.id("c", 6),
            "barcode": self.maybe(str(self.randrange(80)), " "),
            "brand_code": self.maybe(
                f"K{self.randrange(30)}", f" k{self.randrange(30)}", "", "É", "é"
            ),
            "category": self.maybe("Bakery", "Sweets", "bakery"),
            "name": self.maybe(
                "Ab", "ab ", "Ü", "\uff5e", "\U0001f34e", *(f"N{n}" for n in range(25))
            ),
        }

    def day(self) -> dict:
        return {
            "date_id": self.maybe(*DATE_IDS),
            "full_date": self.maybe(
                date(2024, 10, 1), date(2024, 10, 31), date(2024, 11, 1), date(1, 1, 1)
            ),
            "year": self.maybe(1999, 2000, 2024, 2024, 2025, 2026),
            "month": self.maybe(0, 1, 11, 12, 12, 13),
            "day": self.maybe(0, 1, 15, 31, 31, 32),
            "quarter": self.maybe(1, 4, 5),
            "day_of_week": self.maybe(1, 2, 7),
        }

    def receipt(self) -> dict:
        date_columns = (
            "purchase_date_id",
            "scan_date_id",
            "finish_date_id",
            "points_awarded_date_id",
        )
        return {column: self.maybe(*DATE_IDS) for column in date_columns} | {
            "receipt_id": self.id("r", 400),
            "user_id": "u0" if self.random() < 0.33 else self.id("u", 50),
            "points_earned": self.money("0", "5", "-5", "12.50"),
            "purchased_item_count": self.maybe(-1, 0, 1, 2, 3, 4, 2147483647),
            "total_spent": self.money(
                "0", "1.00", "2.01", "2.02", "3", "-3", "1000", "1000.01", "99999999.99"
            ),
            "receipt_status": self.maybe(
                "ACCEPTED", "ACCEPTED", "REJECTED", "Accepted", "ACCEPTED ", ""
            ),
        }

    def rescan(self, receipt_id: str) -> dict:
        return {
            "receipt_id": receipt_id,
            "purchase_date_id": 20241101,
            "total_spent": self.money("1", "2", "3"),
        }

    def item(self) -> dict:
        return {
            "receipt_id": self.id("r", 430),
            "brand_id": self.id("b", self.choice([4, 18])),
            "barcode": self.maybe("", *map(str, range(90))),
            "description": self.maybe(
                "", "  ", "?!", "Ab rolls, 1 l", "AB RLLS 1L", "Ü tea", "long " * 60
            ),
            "final_price": self.money(
                *["1.00"] * 9,
                "1.01",
                "0",
                "-1",
                "0.09",
                "0.10",
                "10",
                "10.01",
                "99999999.99",
            ),
            "quantity_purchased": self.maybe(*[1] * 12, 0, -1, 2, 2147483647),
            "needs_review": self.maybe(True, False),
            "user_flagged_barcode": (
                str(self.randrange(90)) if self.random() < 0.2 else None
            ),
            "user_flagged_new_item": self.maybe(True, False),
            "user_flagged_price": self.money("1.00", "2.00"),
            "user_flagged_quantity": self.maybe(1, 2),
        }

    def export_rows(self, entity: str, record_factory, count: int) -> list[dict]:
        """Generate rows for four export files, one without malformed lines. Line numbers are non-consecutive."""
        rows = []
        for path in (
            f"a/{entity}.json",
            f"a/{entity}.retry.json",
            f"b c+d/{entity}",
            f"é.d/{entity.upper()}.json",
        ):
            lines = [record_factory() for _ in range(count)]
            lines += self.choices(lines, k=count // 8)
            if "retry" not in path:
                lines += [*MALFORMED_LINES, "{}"]
            self.shuffle(lines)
            rows += [
                row | {"line_no": row["line_no"] * 2 + 1}
                for row in make_export_rows(path, *lines)
            ]
        self.shuffle(rows)
        return rows

    def json_object(self, fields: dict[str, str]) -> str:
        """Build a JSON object with random key order and spacing, dropping, corrupting, duplicating or adding fields."""
        pairs = [
            (key, self.choice(EDGE_CASE_VALUES) if self.random() < 0.12 else value)
            for key, value in fields.items()
            if self.random() > 0.06
        ]
        while self.random() < 0.35:
            pairs.append(
                (self.choice([*EDGE_CASE_KEYS, *fields]), self.choice(EDGE_CASE_VALUES))
            )
        self.shuffle(pairs)
        padding = self.choice(["", "", " ", "\t"])
        ensure_ascii = self.random() < 0.5
        body = ",".join(
            f"{json.dumps(key, ensure_ascii=ensure_ascii)}{padding}:{padding}{value}"
            for key, value in pairs
        )
        return f"{padding}{{{body}}}{padding}"

    def json_id(self, prefix: str, cardinality: int) -> str:
        return (
            self.choice(EDGE_CASE_IDS)
            if self.random() < 0.15
            else f'{{"$oid":"{prefix}{self.randrange(cardinality)}"}}'
        )

    def json_time(self) -> str:
        valid_millis = (
            self.choice(_BASE_TIMES)
            + self.randrange(12) * 1_800_000
            + self.choice([0, 0, 1, 900_000])
        )
        return f'{{"$date":{self.choice(EDGE_CASE_MILLISECONDS) if self.random() < 0.12 else valid_millis}}}'

    def json_text(self, *values: str) -> str:
        return json.dumps(self.choice(values))

    def user_record(self) -> str:
        date_fields = {key: self.json_time() for key in ("createdDate", "lastLogin")}
        string_fields = {
            key: self.json_text("CA", " ny", "é")
            for key in ("role", "signUpSource", "state")
        }
        return self.json_object(
            {"_id": self.json_id("u", 200), "active": "true"}
            | date_fields
            | string_fields
        )

    def brand_record(self) -> str:
        string_keys = ("barcode", "brandCode", "category", "categoryCode", "name")
        fields = {
            key: self.json_text(*(f"N{n}" for n in range(12)), "")
            for key in string_keys
        }
        cpg = self.json_object(
            {"_id": self.json_id("c", 60), "name": self.json_text("Mills", "Farms ")}
        )
        return self.json_object(
            {"_id": self.json_id("b", 150), "topBrand": "false", "cpg": cpg} | fields
        )

    def receipt_record(self) -> str:
        date_keys = (
            "purchaseDate",
            "createDate",
            "dateScanned",
            "finishedDate",
            "pointsAwardedDate",
            "modifyDate",
        )
        elements = [
            self.item_record() if self.random() < 0.9 else self.choice(EDGE_CASE_VALUES)
            for _ in range(3)
        ]
        fields = {
            "_id": self.json_id("r", 600),
            "userId": self.json_text(
                "u0", f"u{self.randrange(25)}", f"u{self.randrange(25)}"
            ),
            "rewardsReceiptStatus": self.json_text("ACCEPTED", "REJECTED"),
            "bonusPointsEarned": "5",
            "bonusPointsEarnedReason": '"Daily scan"',
            "pointsEarned": '"12.5"',
            "purchasedItemCount": "2",
            "totalSpent": self.json_text("1.00", "2.01", "2.02", "3"),
            "rewardsReceiptItemList": f"[{','.join(elements[: self.randrange(4)])}]",
        }
        return self.json_object(fields | {key: self.json_time() for key in date_keys})

    def item_record(self) -> str:
        string_fields = dict.fromkeys(
            ("barcode", "description", "partnerItemId", "userFlaggedBarcode"), '"04"'
        )
        flags = dict.fromkeys(
            ("needsReview", "preventTargetGapPoints", "userFlaggedNewItem"), "true"
        )
        prices = dict.fromkeys(
            ("finalPrice", "itemPrice", "userFlaggedPrice"), '"1.00"'
        )
        quantities = dict.fromkeys(("quantityPurchased", "userFlaggedQuantity"), "1")
        return self.json_object(
            {"brandId": f'"b{self.randrange(18)}"'}
            | string_fields
            | flags
            | prices
            | quantities
        )
