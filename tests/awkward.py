"""Small test tables covering edge cases and skewed keys.

All data is synthetic, including the phone numbers, addresses and malformed lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.session import HOT_KEY_ROWS_CONF
from linemill.sources.tables import SCHEMAS

# Force small inputs through the large-data code paths: disable auto broadcast joins and lower the hot key threshold.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "4"}

BLOCK_SIZE = 128 * 1024**2


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder``. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def make_traffic_line(
    phone: str, up: object, down: object, host: str = "a.example", status: str = "200"
) -> str:
    """Build a gateway log line. A missing host produces two empty fields."""
    return "\t".join(
        ["7 ", phone, "192.0.2.1", host or "\t", str(up), str(down), status]
    )


def _make_text_lines() -> list[tuple]:
    files = {
        "a b+c%20.txt": [
            "",
            " ",
            "   ",
            " a",
            "a  b",
            "a  ",
            None,
            "a\tb A,",
            "x--y x- \\ \"q\" 'q'",
            "\t1",
        ],
        "k=v [1]*.txt": [
            "thosu netha tozu thosu  netha   tozu",
            "thosu netha",
            "tozu",
            "xthosu netha tozu",
        ],
        "名字.txt": ["é é ～ \U00020000 a b a　b a b a\x0bb", "netha veja kleta"],
        "nulls only": [None],
        "long.txt": [f"netha veja kleta w{i % 40} the the" for i in range(150)],
    }
    return [
        (name, 700 * index - 1400, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_traffic_log() -> list[tuple]:
    base_time = datetime(2025, 3, 9, 1, 45)
    edge_cases = [
        None,
        "",
        "\t\t",
        "a\tb",
        "1\t2\t3",
        "x\t13600000001\t5\t6\t200",
        "id\tphone\tup\tdown\tstatus",
    ]
    edge_cases += [
        make_traffic_line("13600000001", up, 1)
        for up in ("", " 5", "5 ", "1.5", "+5", "-5", "007", 2**63)
    ]
    edge_cases += [
        make_traffic_line("13700000002", 1, down)
        for down in ("x", "٥", "1e3", "-", 3 * 10**9)
    ]
    edge_cases += [
        make_traffic_line(phone, 1, 2, "")
        for phone in ("", "13", "139", " 1390", "080", "电话号码")
    ]
    edge_cases += [
        make_traffic_line("15000000005", 1, 2, "ÄB.Example", s)
        for s in ("", "-", "0200", "200\t\t")
    ]
    events = [(base_time, line) for line in edge_cases * 2] + [
        (None, make_traffic_line("13800000003", 9, 9))
    ] * 2
    offsets = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 75)] + [
        timedelta(minutes=105, microseconds=1)
    ]
    events += [
        (base_time + offset, make_traffic_line("13900000004", 400_000, 100_000))
        for offset in offsets
    ]
    events += [
        (datetime(1969, 12, 31, 23, 59, 59), make_traffic_line("13900000004", 1, 1))
    ]
    rng = random.Random(1)
    for i in range(300):
        event_time = datetime(2025, 2, 24) + timedelta(minutes=10 * rng.randrange(1500))
        down = 10**7 if i == 0 else rng.randrange(-50, 5000)
        events.append(
            (
                event_time + timedelta(days=4 * (i == 0)),
                make_traffic_line("13812345678", i, down),
            )
        )
    return [
        (
            f"gw {i % 4}=[x]%.log",
            i,
            event_time,
            (event_time or base_time) + timedelta(minutes=30 * (i % 4)),
            line,
        )
        for i, (event_time, line) in enumerate(events)
    ]


def _make_order_lines() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        (None, "01", "1"),
        ("a", None, "5"),
        ("a", "02", "5"),
        ("a", "01", None),
        ("b", "01", None),
    ]
    rows += [
        ("", "", "-0.05"),
        ("c", ' "q" ', "0"),
        ("c", "01", "9999999999999999.99"),
        (None, None, None),
    ]
    rows += [("copies", "01", "2.50")] * 60 + [
        ("huge", f"{i:02d}", "1") for i in range(40)
    ]
    for order in range(30):
        basket = {"01", "02", "03", "04"} if order % 4 == 0 else set()
        basket |= {f"{rng.randrange(12):02d}" for _ in range(3)}
        rows += [
            (f"o{order}", product, str(rng.randrange(4))) for product in sorted(basket)
        ]
    return [
        (order, product, price and Decimal(price)) for order, product, price in rows
    ]


def _make_friend_lists() -> list[tuple]:
    rng = random.Random(3)
    lines = [
        None,
        "",
        "no colon",
        ":a,b",
        "loner:",
        "self:self",
        " a : b , ,c,c,d:e",
        "a:A,\tt",
        "A:a",
        "x:y",
    ]
    lines += [
        "twin1:f1,f2,f3",
        "twin2:f3,f2,f1",
        "half:f1,f2,f4",
        "double:f1,f2,f3,f5,f6,f7",
    ]
    people = [f"p{i}" for i in range(40)]
    lines += [f"star:{','.join(people[:30])}", f"moon:{','.join(people[15:])},star"]
    for i, person in enumerate(people):
        hot_keys = ["star"] * (i % 2) + ["moon"] * (i % 3 == 0)
        lines.append(f"{person}:{','.join(rng.sample(people, 2) + hot_keys)}")
    return [(line,) for line in lines]


def _make_file_listing() -> list[tuple]:
    def make_block(n_bytes: int | None, hosts: list | None) -> dict:
        return {"start_byte": 0, "n_bytes": n_bytes, "hosts": hosts}

    files = [
        ("/top", None, None, 0, None),
        ("/top2", "unknown", None, 1, []),
        (
            "/a/b c/名",
            "ann",
            "g",
            BLOCK_SIZE,
            [
                make_block(BLOCK_SIZE, ["h1", "h1", None, "h2"]),
                None,
                make_block(None, ["h1"]),
            ],
        ),
        (
            "/a/b c/x",
            "ann",
            "g",
            BLOCK_SIZE,
            [make_block(5, None), make_block(5, []), make_block(7, ["h1", "h2", "H2"])],
        ),
        ("/a/b c/y", "ann", "g", BLOCK_SIZE - 1, None),
        ("/a/b c/z", "bob", "g", 2, None),
        ("/a/_e1", "bob", "g", 0, None),
        ("/a/.e2", "bob", "g", 0, None),
    ]
    return [
        (
            path,
            "rw-r--r--",
            owner,
            group,
            n_bytes,
            datetime(2025, 3, 9, 2, minute),
            3,
            BLOCK_SIZE,
            blocks,
        )
        for minute, (path, owner, group, n_bytes, blocks) in enumerate(files)
    ]


EDGE_CASE_ROWS = {
    "text_lines": _make_text_lines(),
    "traffic_log": _make_traffic_log(),
    "order_lines": _make_order_lines(),
    "friend_lists": _make_friend_lists(),
    "file_listing": _make_file_listing(),
    "phone_prefixes": [
        ("13", "North"),
        ("138", "a/b=c%"),
        ("13812345678", "007"),
        ("1_9", "Never"),
        ("15", ""),
    ],
    "products": [
        ("01", "b"),
        ("01", "a"),
        ("01", "a"),
        ("02", None),
        (None, "x"),
        ("", "unknown"),
        ("9", "é "),
    ],
    "product_orders": [("1", "01", 2**31 - 1)] * 20
    + [
        (None, None, None),
        ("2", "1", -3),
        ("3", "01 ", 0),
        ("4", "", 1),
        ("5", "02", None),
        ("", "٥", 4),
    ],
    "url_log": [("http://shop.example/news",)] * 20
    + [
        (url,)
        for url in (
            None,
            "",
            "  ",
            " HTTP://U:p@x@News.Ä.Example:80/a@b ",
            "a.example:?q=news",
        )
    ]
    + [
        (url,)
        for url in (
            "SHOP.example#x",
            "git+ssh://a.example",
            "a.example:1:2",
            "\tnews\t",
        )
    ],
    "member_lines": [
        (line,)
        for line in (
            None,
            "",
            "\t\t\t",
            '+1\t "a\\ \t-2\t03',
            "1\ta\t2",
            "1\ta\t2\t3\t",
        )
    ]
    + [
        (line,)
        for line in (
            "1\ta\t2147483648\t1",
            "2147483648\ta\t\t",
            " 1\ta\t1\t1",
            "1\ta\t1\t1.0",
        )
        * 2
    ],
    "small_files": [
        ("root.txt", "one\r\ntwo\rthree\n\nno end"),
        ("empty", ""),
        ("a/b c+d%41.txt", "same\n"),
        ("a/名/[x]*.txt", "same\n"),
        ("a/_hidden", "h"),
        ("a/_k=v/f", "h"),
        ("ab/f", "\r\n\r"),
        (".dot/f", "a\tb  c"),
        ("k=v/f", "\n"),
    ],
    "file_changes": [
        (3, "put", "a/back", "new words"),
        (-1, "put", "a/gone", "x"),
        (2, "delete", "a", None),
        (2, "delete", "a", None),
        (4, "put", "root.txt", "old"),
        (5, "put", "root.txt", None),
        (6, "PUT", "empty", "ignored"),
        (7, "delete", "missing", None),
        (8, "delete", "k=v/", None),
        (9, "put", "odd//path", "kept kept"),
        (9, "put", "odd//path", "kept kept"),
    ],
}
