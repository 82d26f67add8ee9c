"""Small edge-case versions of all tables. All values, including corrupt ones, are synthetic.

The data is skewed (one security has a third of the bars), with frequent ties and faults of each type.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barmill import schemas, workdays
from tests.builders import HEADER, make_arrow_table, at, make_bar, line

SCHEMAS = {
    "minute_bars": schemas.MINUTE_BARS,
    "incoming_bars": schemas.MINUTE_BARS,
    "market_holidays": schemas.MARKET_HOLIDAYS,
    "report_requests": schemas.REPORT_REQUESTS,
    "run_ledger": {"report_date": "date", "processing_time": "timestamp_ntz"},
    "stored_objects": schemas.OBJECT_LISTING,
    "source_files": {
        "object_key": "string",
        "last_modified": "timestamp_ntz",
        "header_line": "string",
    },
    "source_lines": {
        "line_id": "bigint",
        "object_key": "string",
        "line_text": "string",
    },
}

DAYS = workdays.days_between(date(2021, 7, 26), date(2021, 9, 21))
HOLIDAY = date(2021, 8, 16)

ISINS = [
    "QM0076LLZR43",
    "QM0076LLZR44",
    "qm0076llzr43",
    " QM0076LLZR43 ",
    'a,"b"',
    "指数",
    "",
    "NA",
]
TIMES = "00:00 06:59:59 07:00 07:00:00 07:15 07:15:01 07:45 08:15:01 12:04 15:30 15:31 23:59:59"
BAD_TIMES = ["9:05", "24:00", "10:15 ", "10:15\n", "--:--", ""]
DELAYS = [
    -86_400 * 5,
    -0.5,
    0,
    61.25,
    3600,
    3600,
    3600,
    3600,
    48 * 3600,
    48 * 3600 + 1e-6,
    1.5e6,
]

DATE_TEXTS = [
    *[
        "2021-09-13",
        "20210910",
        "2021.09.15",
        "09-12-2021",
        "2021-09-17T23:59:59",
        "8 sEp 2021",
    ],
    " 20210916  ",
    *"2021-09-17T24:00:00|2021-02-30|0000-01-01|0001-01-01|9999-12-31|2021-9-1|today|".split(
        "|"
    ),
    *[
        "２０２１-０９-１３",
        "2021-09-13\n",
        "\t2021-09-13",
        "1  Sep 2021",
        "x" * 5000,
        None,
    ],
]


def build_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    files, lines = _source(rng)
    return {
        "minute_bars": _bars(rng),
        "report_requests": _requests(rng),
        "run_ledger": _ledger(rng),
        "stored_objects": _generate_stored_objects(rng),
        "source_files": files,
        "source_lines": lines,
        "incoming_bars": _bars(rng)[::9] * 2,
        "market_holidays": [
            (HOLIDAY, None, None),
            (DAYS[0], "a", 12),
            (DAYS[0], "b", 8),
            (DAYS[5], "", 0),
        ],
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _bars(rng: random.Random) -> list[dict]:
    rows = []
    for day in DAYS:
        if day == HOLIDAY or (not workdays.is_workday(day) and day.day % 5):
            continue
        base_price = 20 + rng.randint(-200, 200) / 100
        rows.append(make_bar("FLAT", day, mnemonic=""))
        rows += [
            make_bar(f"TWIN{n}", day, price=base_price * n, mnemonic=f"T{n}")
            for n in (1, 2, 4)
        ]
        for isin in ISINS:
            count = 16 if isin == ISINS[0] else rng.choice([0, 1, 4, 5, 6, 7])
            rows += [
                _generate_edge_case_bar(rng, isin, day, base_price)
                for _ in range(count)
            ]
    rows += rng.choices(rows, k=100) + [rows[40]] * 60
    redelivered_rows = rng.choices(rows, k=100)
    rows += [
        row | {"arrived_at": row["arrived_at"] + timedelta(days=20)}
        for row in redelivered_rows
    ]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_bar(
    rng: random.Random, isin: str, day: date, base_price: float
) -> dict:
    time = rng.choice(TIMES.split())
    price = round(base_price + rng.randint(-40, 40) * 0.025, 3)
    row = make_bar(
        isin,
        day,
        time,
        price,
        mnemonic=f"M{ISINS.index(isin) // 2 + (day.month == 9 and isin in ISINS[:3])}",
        min_price=price - rng.choice([0, 0.125, -0.5]),
        max_price=price + rng.choice([0, 0.375]),
        traded_volume=rng.choice([-5, 0, 1, 70, 70, 900, rng.randint(1, 2**33)]),
        security_desc=rng.choice(["Alpha Ord", "Alpha Ord", 'Älpha "B", new']),
        security_type=rng.choice(["Common stock", "ETF"]),
        currency=rng.choice(["EUR", "EUR", "USD", "unknown"]),
        arrived_at=at(day, time) + timedelta(seconds=rng.choice(DELAYS)),
    )
    faults = [
        {rng.choice(list(schemas.BAR_WITH_METADATA)): None},
        {rng.choice(["start_price", "end_price", "min_price", "max_price"]): math.nan},
        {"start_price": rng.choice([0.0, -1.0, price * 10, price / 10])},
        {"bar_time": rng.choice(BAD_TIMES)},
    ]
    return row | rng.choice(faults) if rng.random() < 0.15 else row


def _requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            at(rng.choice(DAYS[-16:]), rng.choice(["06:00", "17:59:59.5", "18:00"])),
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice(DATE_TEXTS),
        )
        for request_id in range(400)
    ]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 200


def _ledger(rng: random.Random) -> list[tuple]:
    rows = [
        (
            day,
            at(
                day + timedelta(days=rng.choice([0, 0, 1])),
                rng.choice(["08:00", "18:00"]),
            ),
        )
        for day in rng.choices(DAYS, k=40)
    ]
    return rows + rows[:5] + [(date(2021, 9, 14), at(date(2021, 9, 14), "18:00"))]


def _generate_stored_objects(rng: random.Random) -> list[tuple]:
    key_templates = [
        "daily/{:%Y%m%d}.parquet",
        "daily//{}.csv",
        "daily/date={}/part-0.parquet",
        "daily/date={:%Y%m%d}/x.csv",
        "daily/date={}/.part-0.parquet",
        "daily/date={}/_SUCCESS",
        "daily/_temporary/0/date={}/part-0.parquet",
        "Daily/{}.csv",
        "backup/daily/{}.csv",
        "daily/{}.csv.tmp",
        "daily/{:%Y-%m%d}.csv",
    ]
    object_keys = {
        rng.choice(key_templates).format(rng.choice(DAYS)) for _ in range(120)
    } | {"daily/20210230.csv"}
    return [
        (key, rng.choice([0, 10, 2**33]), at(DAYS[-1], "12:00"))
        for key in sorted(object_keys)
    ]


def _source(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    key_templates = ["{0}/{0}_bars_{1}.csv"] * 4 + [
        "{0}_bars_{1}.csv",
        "{0}/re sent/{1} (1)+%20.csv",
    ]
    key_templates += ["archive/{0}/{0}_bars_{1}.csv", "2021-02-30/{0}_{1}.csv"]
    headers = [HEADER] * 6 + [
        "\ufeff" + HEADER,
        HEADER + ",SecurityDesc",
        HEADER.lower(),
        None,
        "",
    ]
    headers += [HEADER.replace("Mnemonic", "Ticker"), HEADER.replace(",", ";")]
    headers += [HEADER.replace("MinPrice,MaxPrice", '"MaxPrice",MinPrice')]
    files, lines = [], []
    for day in DAYS[-14:]:
        for hour in ("07", "08", "09", "24"):
            key, header = rng.choice(key_templates).format(day, hour), rng.choice(
                headers
            )
            files.append((key, at(rng.choice(DAYS[-14:]), "10:00"), header))
            texts = [
                _generate_edge_case_line(rng, day, header)
                for _ in range(rng.choice([0, 15, 30]))
            ]
            lines += [(key, text) for text in texts]
    lines += [("unlisted.csv", line("GONE", DAYS[-1]))]
    return files, [(3 * index, key, text) for index, (key, text) in enumerate(lines)]


def _generate_edge_case_line(rng: random.Random, day: date, header: str | None) -> str:
    base_line = line(
        rng.choice(["A", "A", " A", "a", '"B, ""new"""', "指数"]),
        day + timedelta(days=rng.choice([0, 0, 0, 0, -1, -3, 1])),
        rng.choice(["07:00", "07:00:00", "9:05", "15:30"]),
        rng.choice([10, 10.005, " 12.5 ", '"11"', 0, -1, "1e1"]),
        rng.choice([1, 20, " -3", 2**40]),
    )
    malformed_lines = [
        *[
            "",
            "   ",
            "\t",
            ",,,",
            header or "",
            base_line[: base_line.rindex(",")],
            f'{base_line},"x, y",z',
        ],
        line(
            "A",
            day,
            price=rng.choice(["NA", '"null"', '"1,5"', "inf", "1d", "0x10", " "]),
        ),
        line("A", day, volume=rng.choice(["", "nan", "1.0", "12k", 2**63])),
        line(rng.choice(["N/A", '""']), day),
        base_line.replace(",M,", ",,"),
        base_line.replace("-09-", rng.choice(["-9-", "-13-"])),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.3 else base_line
