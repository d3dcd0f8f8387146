"""Small synthetic retail tables covering edge cases and data quality issues seen in real feeds."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import ITEMS

_SKUS = [*ITEMS, "A", " a", "1:x", "<", *(f"p{i}" for i in range(25))]
_WORDS = [
    "the",
    "a",
    "NULL",
    '"q"',
    "b\\n",
    "x,y",
    "v\x0bt",
    "n\xa0b",
    "é",
    "～",
    "\U0001f600",
    "10",
    "9",
]
_INT_COLUMNS = {"line_no", "quantity", "amount_cents", "price_cents"}
_START = datetime(2024, 1, 1, tzinfo=UTC)


def write_edge_case_tables(data_dir):
    rng = random.Random(5)
    for tables in (
        _make_pos_tables(rng),
        _make_web_tables(rng),
        _make_text_tables(rng),
        _make_catalogue_tables(rng),
        _make_warehouse_tables(rng),
    ):
        for name, (header, data) in tables.items():
            rng.shuffle(data)
            columns = {
                column: pa.array(values, pa.int32() if column in _INT_COLUMNS else None)
                for column, values in zip(header.split(), zip(*data))
            }
            pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def _maybe_null(rng, value):
    return None if rng.random() < 0.1 else value


def _random_skus(rng):
    sampled = rng.choices(
        _SKUS, [1 / rank for rank in range(1, len(_SKUS) + 1)], k=rng.randint(0, 3)
    )
    bundle = rng.choice([[], [], [], [], ["c", "d", "e"], ["p20", "p21"]])
    return [_maybe_null(rng, sku) for sku in sampled + bundle]


def _random_timestamp(rng):
    """Return a random timestamp, often at or one microsecond before a month boundary."""
    if rng.random() < 0.2:
        return _START.replace(month=rng.randint(2, 6)) - timedelta(
            microseconds=rng.randint(0, 1)
        )
    return _START + timedelta(hours=rng.randrange(0, 182 * 24, 5))


def _random_sent_at(rng, event_time):
    return event_time + rng.choice(
        [timedelta(hours=hours) for hours in (-100, 0, 0, 0, 1, 1, 48, 48.001, 900)]
    )


def _with_duplicates(rng, data):
    return [*data, *rng.choices(data, k=len(data) // 8), *[data[0]] * (len(data) // 2)]


def _make_pos_tables(rng):
    receipts, lines = [], []
    for receipt_id in [*range(-40, 120), *range(1000, 1400, 4)]:
        bought_at = _random_timestamp(rng)
        shopper_id = _maybe_null(
            rng, rng.choice([7, rng.randint(1, 70), rng.randint(1, 70)])
        )
        if rng.random() > 0.05:
            receipts.append(
                (
                    receipt_id,
                    rng.choice([1, 1, 2, 3]),
                    shopper_id,
                    bought_at,
                    _random_sent_at(rng, bought_at),
                )
            )
        for line_no, sku in enumerate(_random_skus(rng)):
            quantity = _maybe_null(rng, rng.choice([1, 1, 1, 2, 5, 0, -1, 2**31 - 1]))
            amount = _maybe_null(rng, rng.choice([100, 250, 900, 4000, 0, -250]))
            lines.append(
                (
                    receipt_id,
                    line_no,
                    sku,
                    quantity,
                    amount,
                    _random_sent_at(rng, bought_at),
                )
            )
    return {
        "receipts": (
            "receipt_id store_id shopper_id bought_at sent_at",
            _with_duplicates(rng, receipts),
        ),
        "receipt_lines": (
            "receipt_id line_no sku quantity amount_cents sent_at",
            _with_duplicates(rng, lines),
        ),
    }


def _make_web_tables(rng):
    carts, changes = [], []
    for cart_id in range(-20, 220):
        ts = _random_timestamp(rng)
        trip_kind = rng.choice([None, "party", "Party", "weekly"])
        shopper_id = _maybe_null(rng, rng.randint(60, 90))
        carts.append(
            (
                cart_id,
                shopper_id,
                _maybe_null(rng, _random_skus(rng)),
                trip_kind,
                ts,
                _random_sent_at(rng, ts),
            )
        )
    for change_id in range(150):
        ts = _START + timedelta(days=rng.choice([10, 100, 150]))
        skus = _maybe_null(rng, _random_skus(rng))
        changes.append(
            (
                change_id,
                rng.randint(180, 240),
                rng.random() < 0.3,
                skus,
                ts,
                _random_timestamp(rng),
            )
        )
    watch_sets = [
        (watch_id, _maybe_null(rng, _random_skus(rng)), "team")
        for watch_id in range(120)
    ]
    return {
        "carts": (
            "cart_id shopper_id skus trip_kind ordered_at sent_at",
            _with_duplicates(rng, carts),
        ),
        "cart_changes": (
            "change_id cart_id is_cancel skus changed_at sent_at",
            _with_duplicates(rng, changes),
        ),
        "watch_sets": (
            "watch_id skus team",
            [*watch_sets, (-1, _SKUS, None), (-2, ["never", "bag"], None)],
        ),
    }


def _make_text_tables(rng):
    def make_line(separators):
        words = rng.choices(_WORDS, k=rng.randint(0, 5))
        return _maybe_null(
            rng, "".join(word + rng.choice(separators) for word in words)
        )

    whitespace = [" ", "  ", "\t", "\f", "\n", "\r\n"]
    byte_sequences = [
        b"\xef\xbb\xbf",
        b"a",
        b"\n",
        b"\r",
        b"\r\n",
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xc2\x85",
        b"\x00",
    ]
    files = [
        _maybe_null(rng, b"".join(rng.choices(byte_sequences, k=rng.randint(0, 7))))
        for _ in range(300)
    ]
    return {
        "text_lines": (
            "line_id file_name line_text landed_at",
            [
                (i, rng.choice("fgg"), make_line(whitespace), _random_timestamp(rng))
                for i in range(150)
            ],
        ),
        "basket_lines": (
            "line_id file_name line_text",
            [(i, "f", make_line(whitespace)) for i in range(150)],
        ),
        "basket_exports": (
            "export_id line_text",
            [(i, make_line(["|", " | ", "||", " "])) for i in range(60)],
        ),
        "documents": ("doc_id text", [(i, make_line(whitespace)) for i in range(60)]),
        "raw_files": (
            "file_id file_name file_bytes",
            [(i, "f", data) for i, data in enumerate(files)],
        ),
    }


def _make_catalogue_tables(rng):
    # Covers two root departments, a nine-level chain, a missing parent, a cycle and a self-referencing category.
    parents = {2: None, 10: None, 3: 2, 4: 10, 5: 99, 6: 7, 7: 6, 8: 8, 9: 6} | {
        n: n - 1 for n in range(11, 20)
    }
    category_ids = [2, 3, 3, 3, 4, 4, 4, 5, 8, 9, 404, None]
    products = [
        (
            sku,
            "name",
            "brand",
            19 if sku == "p24" else rng.choice(category_ids),
            rng.choice([None, 999, 1000]),
        )
        for sku in _SKUS
        if sku != " a"
    ]
    return {
        "categories": (
            "category_id parent_id category_name",
            [(*edge, "name") for edge in parents.items()],
        ),
        "products": ("sku product_name brand category_id price_cents", products),
    }


def _make_warehouse_tables(rng):
    parts = [
        (key, *(_maybe_null(rng, rng.choice(names)) for names in ("XYZW", "abc")))
        for key in range(12)
    ]
    lineitem = [
        (rng.randint(0, 40), _maybe_null(rng, rng.randint(-2, 13))) for _ in range(150)
    ]
    events = []
    for event_id in range(300):
        # Span the early-morning DST fall-back transition in the test time zone.
        ts = datetime(2024, 4, 7) + timedelta(
            minutes=30 * rng.randint(0, 40), microseconds=rng.randint(0, 1)
        )
        values = (ts, rng.randint(1, 9), rng.choice(["view", "buy", "View", "error"]))
        events.append((event_id, *(_maybe_null(rng, value) for value in values)))
    return {
        "part": ("p_partkey p_brand p_type", parts),
        "lineitem": ("l_orderkey l_partkey", _with_duplicates(rng, lineitem)),
        "events": ("event_id ts user_id event_type", _with_duplicates(rng, events)),
    }
