"""Small tables covering edge cases. All data, including the malformed CSV, is synthetic."""

import datetime as dt
from pathlib import Path
from random import Random

from payrel.schema import LOOKUPS, TABLES
from tests.support import DIMENSION_ROWS, parse_timestamp, payment

BIG_ID = 2**62
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "NULL",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "\nleading break",
    "ends in a comma\nx,",
    "a\n7,looks,like,a record\nb",
    "carriage\r\nreturn\r",
    '"',
    "नूथिदी 🙂",
    "🙂" * 40,
]
_BANKS = [
    (1, "Zorvani Bank"),
    (2, "Velmora Bank"),
    (3, "VELMORA BANK"),
    (4, "Crédit Ulmérane"),
    (5, "Wrenlow Trust Bank"),
    (6, "Idle Bank"),
    (BIG_ID, "Kelmira Bank"),
]
_DEVICES = [
    *DIMENSION_ROWS["devices"],
    (5, "Android", "15"),
    (6, "Android", None),
    (7, "Web", ""),
]
_REASONS = [
    *DIMENSION_ROWS["failure_reasons"],
    (4, "Issuer timeout"),
    (5, "Never used"),
]
# Covers both sides of midnight and month end, a DST gap and overlap, and a missing month (April).
_TIMESTAMPS = [
    "2024-11-03 01:20:00",
    "2025-01-31 23:40:00",
    "2025-03-09 02:10:00",
    "2025-03-20 00:00:00",
    "2025-05-05 12:00:00",
    "2025-08-01 00:00:00",
    "2025-09-10 02:30:00",
]
# Gaps in seconds at and around the one-minute, 30-minute and two-hour thresholds.
_GAPS = [0, 0, 0.25, 59.5, 60, 60.5, 1799, 1800, 1800.5, 3600, 7200, 7200.5]
_AMOUNTS = [
    "99.00",
    "99.00",
    "99.00",
    "10.50",
    "0.00",
    "-0.40",
    "112500.00",
    "9999999999.99",
]


def edge_case_tables() -> dict[str, list[tuple]]:
    tables, rng = _main_tables(), Random(8)
    lags = [dt.timedelta(seconds=lag) for lag in (-1, 0, 900, 900.5, 901, 10**6)]
    received_messages = rng.choices(
        [*tables["txn_feed"], (-7, dt.datetime(2025, 10, 1))], k=2000
    )
    lake_tables = {
        "lake_txns": [
            *tables["txns"],
            *(message[2:] for message in tables["txn_feed"]),
            (None,) * 10,
        ],
        "lake_users": [(7, None, None, None), *tables["users"][5:] * 2, (None,) * 4],
        "lake_merchants": [(1, "m" * 121, None), (2, "🙂" * 120 + " ", "")],
        "lake_lookups": [
            (1, "Twin Bank", "unused", "banks"),
            (None, "Twin Bank", None, "banks"),
            (2, "Stray Bank", None, "Banks"),
            (1, None, "v" * 21, "devices"),
            (3, "Twin Bank", None, "banks"),
            (3, "Third Bank", None, "banks"),
            (4, "Unknown 2", None, "banks"),
        ],
    }
    return tables | {
        "feed_arrivals": [
            (i, message[0], message[1] + rng.choice(lags))
            for i, message in enumerate(received_messages)
        ],
        "user_routes": [
            (i, rng.randrange(70), *rng.choice(tables["txns"])[2:4]) for i in range(300)
        ],
        **{
            name: [(i, *row) for i, row in enumerate(rows)]
            for name, rows in lake_tables.items()
        },
    }


def _main_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    cities = ["Dovkot", " DOVKOT ", "Émere", "émere", "  ", "", None]
    signup_dates = [None, dt.date(2024, 1, 1), dt.date(2025, 3, 9), dt.date(2025, 6, 1)]
    txns = [
        _random_payment(rng, txn_id) for txn_id in rng.sample(range(-50, 9000), 1500)
    ]
    return {
        "users": [
            (
                i,
                rng.choice(EDGE_CASE_TEXTS),
                rng.choice(cities),
                rng.choice(signup_dates),
            )
            for i in range(1, 60)
        ],
        "merchants": [
            (i, name, rng.choice(["Fuel", "fuel", None]))
            for i, name in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        "banks": _BANKS,
        "payment_modes": [*DIMENSION_ROWS["payment_modes"], (6, "Voucher")],
        "devices": _DEVICES,
        "failure_reasons": _REASONS,
        "txns": txns,
        "txn_feed": _generate_feed(rng, txns),
        **_archive_tables(),
    }


def _random_payment(
    rng: Random, txn_id: int, timestamps: list[str] = _TIMESTAMPS
) -> tuple:
    """Generate a random payment with skewed keys.

    About a third share one user, merchant and amount. ID 99 matches no dimension row.
    """
    is_hot_key = rng.random() < 1 / 3
    bank = rng.choices([1, 2, 3, 4, 5, BIG_ID, 99], [8, 6, 1, 3, 2, 3, 1])[0]
    failed = rng.random() < {1: 0.7, 5: 0}.get(bank, 0.3)
    txn_time = parse_timestamp(rng.choice(timestamps)) + dt.timedelta(
        seconds=sum(rng.choices(_GAPS, k=2))
    )
    return payment(
        txn_id,
        "FAILED" if failed else "SUCCESS",
        str(txn_time),
        "99.00" if is_hot_key else rng.choice(_AMOUNTS),
        user=1 if is_hot_key else rng.choice([*range(1, 50), 99]),
        merchant=1 if is_hot_key else rng.choice([1, 2, 2, 3, 4, 5, 99]),
        bank=bank,
        mode=rng.choices([1, 2, 4, 6, 99], [8, 4, 8, 1, 1])[0],
        device=rng.choices([1, 2, 3, 4, 5, 6, 7, 99], [5, 5, 3, 3, 2, 2, 1, 1])[0],
        reason=rng.choice([1, 2, 3, 4, 99, None] if failed else [1, *[None] * 9]),
    )


def _generate_feed(rng: Random, txns: list[tuple]) -> list[tuple]:
    timestamps = ["2025-10-31 20:00:00", "2025-10-31 23:30:00", "2025-11-02 00:45:00"]
    messages = []
    for message_id in rng.sample(range(5000), 700):
        txn_id = rng.choice([rng.choice(txns[:60])[0], rng.randrange(9000, 9300)])
        values = list(_random_payment(rng, txn_id, timestamps))
        sent_at = values[7] + dt.timedelta(seconds=rng.choice([*_GAPS, -0.5, 90_000]))
        if rng.random() < 0.1:
            values[rng.randrange(1, len(values))] = None
        elif rng.random() < 0.05:
            values[8] = rng.choice(["PENDING", "failed", "FAILED ", ""])
        elif rng.random() < 0.05:
            values[7] = parse_timestamp(rng.choice(_TIMESTAMPS))
        messages.append((message_id, sent_at, *values))
    return messages + rng.choices(messages, k=60) + [messages[0]] * 300


def random_texts(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices('ab ,"\n\r\\é', k=rng.randrange(6))) for _ in range(count)
    ]


def csv_line(values: tuple) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        if value == "" or any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    return ",".join(map(format_field, values))


def valid_delivery() -> dict[str, list[str]]:
    """Return CSV records for each table, covering the edge cases that pass validation."""
    tables = DIMENSION_ROWS | {
        "users": [
            (i, text, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, start=1)
        ],
        "txns": [
            payment(1, "FAILED", "2025-03-09 02:30:00", bank=3, reason=2),
            payment(2, "SUCCESS", "2025-04-01 00:00:00", "-5.00", reason=1),
            payment(BIG_ID, "FAILED", amount="9999999999.99", bank=2, device=4),
        ],
    }
    records = {name: list(map(csv_line, rows)) for name, rows in tables.items()}
    records["txns"] += [
        ' 007 ,+1,"1",1,1,1, 5.125 ," 2025-01-01 10:00:00 ","FAILED",',
        "-8,1,1,1,1,1,-5.125,2024-02-29 23:59:59,FAILED,3",
    ]
    records["merchants"] += ["3,Tul Works," + "x" * 40 + "   "]
    return records


def write_delivery(folder: Path, records: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        lines = [",".join(table.columns), *records[table.name], ""]
        (folder / f"{table.name}.csv").write_text("\n".join(lines), "utf-8", newline="")
    return str(folder)


def _invalid_delivery() -> dict[str, list[str]]:
    records = valid_delivery()
    valid_time = "2025-01-01 10:00:00"
    amounts = ['"2,340.75"', "9999999999.995", "5.", ".5", "1e3", '""', "", "\t5"]
    times = [
        "2025-02-29 10:15:00",
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01",
        "",
    ]
    statuses = [
        "failed",
        "FAILED ",
        '""',
        "",
        "REVERSED_BY_ISSUER",
        '"FAI"LED',
        'FAI"LED',
        '"FAI',
    ]
    ids = ["4.0", str(2**63), "٣", '""', " ", "", "7", "1", "1"]
    records["txns"] += [
        *(
            f"{20 + i},1,1,1,1,1,{amount},{valid_time},FAILED,"
            for i, amount in enumerate(amounts)
        ),
        *(f"{30 + i},1,1,1,1,1,1,{time},FAILED,1" for i, time in enumerate(times)),
        *(
            f"{40 + i},1,1,1,1,1,1,{valid_time},{status},"
            for i, status in enumerate(statuses)
        ),
        *(f"{txn_id},1,1,1,1,1,1,{valid_time},SUCCESS," for txn_id in ids),
        f"20,1,1,1,1,1,1,{valid_time},SUCCESS,",
        f"50,99,99,99,99,99,1,{valid_time},FAILED,99",
        f"50,1,1,1,1,1,1,{valid_time},SUCCESS,",
        f"51,21,5,1,5,1,1,{valid_time},FAILED,4",
        f"52,1,1,1,1,1,1,{valid_time},SUCCESS",
        f"53,1,1,1,1,1,1,{valid_time},SUCCESS,,",
        ",".join(TABLES[-1].columns),
        "",
    ]
    records["users"][3:3] = [
        '20,"never closed,Dovkot,2024-01-01',
        "21,,Dovkot,2024-02-30",
    ]
    records["users"] += [
        '22,"short\nrecord",',
        f'23,"{'ab""' * 3000}",,',
        '24,stray"quote,,',
        "",
    ]
    records["users"] += [
        '25,"opens,,',
        "26,Between,,",
        '27,closes",,',
        '28,"a\n29,Hidden,,',
    ]
    records["merchants"] += ['"merchant_id","merchant_name","category"']
    records["banks"] += [
        "01,Other Bank",
        "5,Velmora Bank",
        "6,Other Bank",
        "7,",
        ",Nameless",
    ]
    records["payment_modes"] += ["6,instant", "7," + " " * 40 + "x"]
    records["devices"] += ["1,Android,15", "5,,", "6,Web"]
    records["failure_reasons"] += ["2,Issuer timeout", "4,"]
    return records


def _archive_tables() -> dict[str, list[tuple]]:
    """Build archive tables for an invalid delivery, a valid one and one missing merchants."""
    incomplete = {
        name: texts for name, texts in valid_delivery().items() if name != "merchants"
    }
    archive = {"csv_records": [], "csv_lookups": []}
    for delivery, records in {
        2: _invalid_delivery(),
        5: valid_delivery(),
        10: incomplete,
    }.items():
        for table in (table for table in TABLES if table.name in records):
            archive_rows = archive["csv_lookups" if table in LOOKUPS else "csv_records"]
            texts = records[table.name]
            for file_index, file_records in enumerate([texts[:2], texts[2:]]):
                for record_no, text in enumerate(
                    [",".join(table.columns), *file_records]
                ):
                    lineage = (
                        delivery,
                        table.name,
                        f"{table.name}_{file_index}.csv",
                        record_no,
                    )
                    archive_rows.append((len(archive_rows), *lineage, text))
    return archive
