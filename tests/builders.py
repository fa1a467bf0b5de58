"""Builders for small test tables. All IDs, devices, locations and malformed text are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve import schema

START = datetime(2024, 7, 1, tzinfo=UTC)

SCHEMAS = {
    "device_txns": schema.TRANSACTIONS,
    "txn_feed": schema.FEED,
    "fraud_verdicts": schema.VERDICTS,
    "upload_lines": schema.UPLOAD_LINES,
    "forest_nodes": schema.FOREST_NODES,
    "exchange_rates": schema.EXCHANGE_RATES,
}

EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "01-01-1970 00:00",
    "31-12-1969 23:59",
    "29-02-2024 23:59",
    "29-02-2023 10:00",
    "31-04-2024 10:00",
    "10-03-2024 02:30",
    "05-07-2024 24:00",
    "05-07-2024 10:60",
    "05-07-2024",
    "5-7-2024 9:05",
    " 05-07-2024 10:00",
    "05-07-2024 10:00 ",
    "05-07-2024 10:00\n",
    "05-07-2024T10:00",
    "05-07-2024 10:00:30",
    "2024-07-05 10:00",
    "٠٥-٠٧-٢٠٢٤ ١٠:٠٠",
)
EDGE_CASE_LOCATIONS = (
    None,
    "",
    "unknown",
    "(Decimal('12.5'), Decimal('-12.5'))",
    "(Decimal('-0.4'), Decimal('.5'))",
    "(Decimal('5.'), Decimal('007'))",
    "(Decimal('3E-7'), Decimal('1E+2'))",
    "(Decimal('1.2.3'), Decimal('1-2'))",
    "(Decimal('-'), Decimal('.'))",
    "(Decimal('10'),Decimal('20'))",
    "(Decimal('NaN'), Decimal('20'))",
    "(Decimal('90'), Decimal('180'))",
    "(Decimal('-90'), Decimal('-179.9'))",
    "(Decimal('91'), Decimal('0'))",
    "(Decimal('9999999999.4'), Decimal('9999999999.5'))",
    f"(Decimal('1.{'4' + '9' * 60}'), Decimal('{'1' * 50}'))",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -5.25, 1e6)
# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    None,
    "",
    " a",
    "A",
    "é",
    "é",
    'a "b", c\\',
    "x" * 3000,
    "～",
    "\U0001f4b3",
)
EDGE_CASE_FLAGS = (None, "", "Yes", "yes ", "1")


def format_timestamp(minute: int) -> str:
    """Return the device timestamp string for ``minute`` minutes after ``START``."""
    return (START + timedelta(minutes=minute)).strftime("%d-%m-%Y %H:%M")


def format_location(latitude: float, longitude: float) -> str:
    return f"(Decimal('{latitude}'), Decimal('{longitude}'))"


def txn(txn_id: int, **changes) -> dict:
    """Build a valid, non-fraud transaction, with ``changes`` overriding the defaults."""
    defaults = {
        "txn_id": txn_id,
        "user_id": 1,
        "device_id": "d",
        "timestamp": format_timestamp(0),
        "location": format_location(10.5, -20.25),
        "previous_login_location": format_location(10.5, -20.25),
        **dict.fromkeys(schema.CATEGORIES, "a"),
        "transaction_amount": 10.0,
        "frequency": 1,
        "response_time": 0.5,
        "access_frequency": 2,
        "click_rate": 0.25,
        "average_session_duration": 60.0,
        "anomaly_score": 0.1,
        "fraud_risk_score": 10.0,
        "flagged_fraud": "no",
    }
    return defaults | changes


def message(message_id: int, txn_id: int, minute: float = 0, **changes) -> dict:
    metadata = {
        "message_id": message_id,
        "received_at": START + timedelta(minutes=minute),
    }
    return metadata | txn(txn_id, **changes)


def verdict(verdict_id: int, txn_id: int, minute: float, flag: str | None) -> dict:
    decided_at = START + timedelta(minutes=minute)
    return dict(
        zip(schema.VERDICTS.names, (verdict_id, txn_id, decided_at, flag), strict=True)
    )


def csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table: str = "device_txns"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[table]), SCHEMAS[table])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows and the two test forests as Parquet. Other tables are written empty."""
    tables = {"forest_nodes": forest_nodes()} | tables
    for name, table_schema in SCHEMAS.items():
        arrow_table = _to_arrow_table(tables.get(name, ()), table_schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def forest_nodes() -> list[dict]:
    """Build the node rows of the champion and challenger forests.

    On otherwise default rows, the champion alerts if ``anomaly_score`` > 0.5.
    """
    forests = {
        "champion": [
            ("anomaly_score", 0.5, ("currency", "b", 1, 3), ("hour", 11.5, 10, 8)),
            (
                "device_type",
                "",
                ("fraud_risk_score", 50.0, 2, ("latitude", 0.0, 9, 4)),
                7,
            ),
            5,
        ],
        "challenger": [
            (
                "transaction_amount",
                10.0,
                0,
                ("vpn_usage", "a", 10, ("frequency", 3.0, 2, 9)),
            ),
            ("anomaly_score", 0.7, ("click_rate", 0.5, 0, 3), 10),
        ],
    }
    return [
        dict(zip(schema.FOREST_NODES.names, (name, tree_no, *node), strict=True))
        for name, forest in forests.items()
        for tree_no, tree in enumerate(forest)
        for node in _flatten_tree(tree, 0)
    ]


def make_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate dirty tables with duplicates, ties, a long user-device chain and skewed keys.

    One user and one device each account for about a third of the rows.
    """
    rng = random.Random(seed)
    history = [_make_dirty_txn(rng, txn_id) for txn_id in range(-20, 480)]
    chain = [(500 + i, 1000 + (i + 1) // 2, f"link-{i // 2}") for i in range(24)]
    history += [txn(i, user_id=user, device_id=device) for i, user, device in chain]
    history += [txn(2**62, user_id=1000, flagged_fraud="yes")]
    history += rng.choices(history, k=40) + history[:1] * 30

    feed = [
        message(
            i,
            minute=_random_boundary_minute(rng),
            **_make_dirty_txn(rng, rng.randrange(450, 700)),
        )
        for i in rng.sample(range(400), 400)
    ]
    flags = ("yes", "yes", "no", "no", *EDGE_CASE_FLAGS)
    verdicts = [
        verdict(
            i,
            rng.randrange(350, 720),
            _random_boundary_minute(rng) - i % 2 / 2,
            rng.choice(flags),
        )
        for i in range(500)
    ]
    return {
        "device_txns": rng.sample(history, len(history)),
        "txn_feed": feed,
        "fraud_verdicts": verdicts + verdicts[::7],
        "upload_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in make_dirty_uploads(rng).items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "exchange_rates": [
            _make_dirty_exchange_rate(rng, rate_id) for rate_id in range(60)
        ]
        * 2,
    }


def make_dirty_uploads(rng: random.Random) -> dict[str, list[str]]:
    """Generate CSV lines by file name, with varying headers and deliberately malformed lines."""
    column_names = schema.TRANSACTIONS.names

    def make_csv_lines(columns: list[str]) -> list[str]:
        rows = (
            _make_dirty_txn(rng, i) | {"timestamp": format_timestamp(i * 500)}
            for i in range(25)
        )
        lines = [
            csv_line(row.get(name.lower(), "x") for name in columns) for row in rows
        ]
        header = csv_line(columns)
        return [
            header,
            *lines,
            "",
            header,
            lines[0],
            lines[1][:30],
            lines[2] + ",",
            " ",
        ]

    numeric_cases = (
        "",
        '""',
        '"7"',
        "007",
        "-0",
        "+1",
        " 1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "-Inf",
        "inf",
    )
    quoting_cases = (
        'a"b',
        '"a"b',
        '"a',
        '"a""b"',
        '"a,b"',
        '"a\\"',
        '"""',
        '""""',
        ' "a"',
    )
    return {
        "plain.csv": make_csv_lines(column_names),
        "reversed & 100% LOUD.csv": make_csv_lines(
            [name.upper() for name in reversed(column_names)]
        ),
        "unlabelled.csv": make_csv_lines([*column_names[1:-1], "Note, long"]),
        "no currency.csv": make_csv_lines(
            [name for name in column_names if name != "currency"]
        ),
        "header only.csv": [csv_line(column_names)],
        f"{'long ' * 39}x.csv": ["user_id,txn_id", f"u-7,{10**30}", "007,"],
        "numbers.csv": [
            "frequency,click_rate",
            *(x for v in numeric_cases for x in (f"{v},", f",{v}")),
        ],
        "quotes.csv": ["currency,txn_id", *(f"{text},1" for text in quoting_cases)],
        "types.csv": [
            "frequency,txn_id,user_id,on,mixed,none",
            "-2147483648,2147483648,9223372036854775808,TRUE,true,",
            '2147483647,1,1,false,1,""',
        ],
    }


def _random_boundary_minute(rng: random.Random) -> int:
    """Sample a minute offset. Samples often tie or are exactly 30m, 1h, 1d or 7d apart."""
    days = rng.choice((0, 0, 0, 1, 7, 8, 9, 10, 37, 38, 120))
    return days * 1440 + rng.choice((0, 0, 1, 4, 5, 9, 10, 30, 31, 60, 61, 800, 1439))


def _make_dirty_exchange_rate(rng: random.Random, rate_id: int) -> dict:
    day = (START + timedelta(days=1, minutes=_random_boundary_minute(rng))).date()
    rate = rng.choice((rng.uniform(0.1, 9), rng.choice(EDGE_CASE_NUMBERS[:-1])))
    values = (rate_id, rng.choice("abz"), day, rate)
    return dict(zip(schema.EXCHANGE_RATES.names, values, strict=True))


def _make_dirty_txn(rng: random.Random, txn_id: int) -> dict:
    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def random_location() -> str:
        return format_location(
            round(rng.uniform(-3, 3), 3), round(rng.uniform(177, 180), 3)
        )

    upper_bounds = {
        "transaction_amount": 40,
        "fraud_risk_score": 100,
        "average_session_duration": 600,
    }
    upper_bounds |= dict.fromkeys(("response_time", "click_rate", "anomaly_score"), 1)
    user = rng.choice((1, rng.randrange(60), rng.randrange(60)))
    return txn(
        txn_id,
        user_id=maybe_corrupt(user, (None, -(2**63), 2**63 - 1)),
        device_id=maybe_corrupt(
            rng.choice(("hot", f"d{user}", f"d{user // 2}")), EDGE_CASE_TEXTS
        ),
        timestamp=maybe_corrupt(
            format_timestamp(_random_boundary_minute(rng)), EDGE_CASE_TIMESTAMPS
        ),
        location=maybe_corrupt(random_location(), EDGE_CASE_LOCATIONS),
        previous_login_location=maybe_corrupt(random_location(), EDGE_CASE_LOCATIONS),
        frequency=maybe_corrupt(rng.randrange(6), (None, 2**31 - 1, -(2**31))),
        access_frequency=maybe_corrupt(rng.randrange(30), (None, -1)),
        flagged_fraud=maybe_corrupt(
            rng.choice(("yes", "no", "no", "no")), EDGE_CASE_FLAGS
        ),
        **{
            name: maybe_corrupt(rng.choice("aabc"), EDGE_CASE_TEXTS)
            for name in schema.CATEGORIES
        },
        **{
            n: maybe_corrupt(round(rng.uniform(0, high), 2), EDGE_CASE_NUMBERS)
            for n, high in upper_bounds.items()
        },
    )


def _flatten_tree(tree: tuple | int, node_no: int) -> Iterator[tuple]:
    """Yield a tree's node rows in preorder.

    A tree is either a leaf's fraud count out of ten, or ``(feature, split_value, left, right)``.
    """
    if isinstance(tree, int):
        yield node_no, "leaf", "", 0.0, "", -1, -1, 10, tree
        return
    feature, split_value, *branches = tree
    left, right = (
        [*_flatten_tree(branch, 2 * node_no + i)]
        for i, branch in enumerate(branches, 1)
    )
    is_category = isinstance(split_value, str)
    split = (
        ("category", feature, 0.0, split_value)
        if is_category
        else ("number", feature, split_value, "")
    )
    counts = (left[0][i] + right[0][i] for i in (-2, -1))
    yield node_no, *split, left[0][0], right[0][0], *counts
    yield from left + right


def _to_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))
