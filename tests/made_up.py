"""Generate a small synthetic dataset for the tests.

Three groups of victims each share a campaign, two scanners target nearly every victim, and one skewed victim has a
third of the rows. The rest covers edge cases: nulls, duplicates, a missing file, bad timestamps and malformed text.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_DATE = date(2024, 2, 24)
MISSING_DAY = 10
SKEWED_VICTIM_ID = 7
VICTIM_GROUPS = [[100 * group + member for member in range(8)] for group in (1, 2)] + [
    [2**40 + member for member in range(8)]
]
CAMPAIGNS = [
    [f"010.{octet:03d}.{250 + member}" for member in range(6)]
    + [f"010.{octet + 1:03d}.000"]
    for octet in (0, 4, 8)
]
SCANNERS = ["192.000.002", "203.000.113"]

_TABLE_SCHEMAS = {
    "attack_logs": {
        "day_idx": pa.int32(),
        "log_date": pa.date32(),
        "victim_id": pa.int64(),
        "attacker_ip": pa.string(),
        "seen_at": pa.timestamp("us"),
    },
    "log_lines": {"day_idx": pa.int32(), "line": pa.string()},
    "rating_lines": {"target_day": pa.int32(), "line": pa.string()},
    "ratings": {
        "target_day": pa.int32(),
        "victim_id": pa.int64(),
        "subnet": pa.string(),
        "score": pa.float64(),
    },
    "list_entries": {
        "experiment": pa.string(),
        "target_day": pa.int32(),
        "victim_id": pa.int64(),
        "subnet": pa.string(),
        "score": pa.float64(),
    },
    "victim_factors": {"victim_id": pa.int64(), "features": pa.list_(pa.float64())},
    "subnet_factors": {"subnet": pa.string(), "features": pa.list_(pa.float64())},
}

_EDGE_CASE_ADDRESSES = [
    *(
        None,
        "",
        "2001:db8::1",
        ".",
        ".5",
        "a.",
        "10.0.250.1",
        "010.000.250",
        " 010.000.250.001",
        "010.000.250.001 ",
    ),
    *(
        "256.1.1.1",
        "::FFFF:10.0.0.1",
        "hôte.é.invalid",
        "\U0001f600.x.y",
        "ａ.x.y",
        "1.23.4.5",
        "12.3.4.5",
    ),
]


def format_log_line(
    log_date: object, victim: object, address: str, note: str = ""
) -> str:
    fields = (
        log_date,
        "05:54:21",
        victim,
        1,
        address,
        56976,
        "192.168.000.001",
        23,
        6,
        "S",
        "drop",
        note,
    )
    return ",".join(f'"{field}"' for field in fields)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_dataset(folder: Path) -> str:
    rng = random.Random(5)
    ratings = _ratings(rng)
    return write_tables(
        folder,
        attack_logs=_generate_attack_logs(rng),
        log_lines=_generate_log_lines(rng),
        ratings=ratings,
        rating_lines=_generate_rating_lines(ratings),
        list_entries=_generate_list_entries(rng),
        victim_factors=_vectors(
            rng,
            [
                SKEWED_VICTIM_ID,
                -3,
                999,
                *(victim for group in VICTIM_GROUPS for victim in group[1:]),
            ],
        ),
        subnet_factors=_vectors(
            rng,
            [
                *SCANNERS,
                "",
                "é",
                *(subnet for campaign in CAMPAIGNS for subnet in campaign),
            ],
        ),
    )


def daily_chance(victim: int, subnet: str) -> float:
    """Return the approximate probability that an observed (victim, subnet) pair appears in a given daily file."""
    if subnet in SCANNERS:
        return 1.0 if victim == SKEWED_VICTIM_ID else 0.5
    if any(
        victim in group and subnet in campaign
        for group, campaign in zip(VICTIM_GROUPS, CAMPAIGNS)
    ):
        return 0.75
    return {"240": 0.0, "241": 0.3}.get(subnet[:3], 0.13)


def _generate_pairs(rng: random.Random) -> list[tuple[int, str]]:
    """Generate the (victim, attacker subnet) pairs for one day."""
    pairs = []
    for victims, campaign in zip(VICTIM_GROUPS, CAMPAIGNS):
        for victim in victims:
            pairs += [(victim, subnet) for subnet in campaign if rng.random() < 0.75]
            pairs += [(victim, subnet) for subnet in SCANNERS if rng.random() < 0.5]
            pairs += [
                (victim, f"240.{rng.randrange(256):03d}.{rng.randrange(4):03d}")
            ] * (rng.random() < 0.4)
    return (
        pairs
        + [(SKEWED_VICTIM_ID, f"241.000.{rng.randrange(200):03d}") for _ in range(70)]
        + [(SKEWED_VICTIM_ID, SCANNERS[0])]
    )


def _generate_attack_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for day in set(range(1, 18)) - {MISSING_DAY}:
        attacks = [
            (victim, f"{subnet}.{rng.randrange(3):03d}")
            for victim, subnet in _generate_pairs(rng)
        ]
        attacks += [
            (rng.choice([SKEWED_VICTIM_ID, -3, 100, None]), address)
            for address in rng.sample(_EDGE_CASE_ADDRESSES, 9)
        ]
        for victim, address in attacks + rng.sample(attacks, 60):
            log_date = BASE_DATE + timedelta(
                day - (rng.randrange(8) if rng.random() < 0.1 else 0)
            )
            time_offset = timedelta(
                minutes=30 * rng.randrange(4), seconds=rng.randrange(2)
            )
            seen_at = datetime.combine(log_date, time(1)) + time_offset
            rows.append(
                (
                    day,
                    log_date,
                    victim,
                    address,
                    seen_at if rng.random() < 0.97 else None,
                )
            )
    bad_dates_by_day = {
        3: date(1, 1, 1),
        4: date(1969, 12, 31),
        9: BASE_DATE + timedelta(11),
        15: date(2000, 1, 1),
    }
    for day, log_date in bad_dates_by_day.items():
        rows.append(
            (
                day,
                log_date,
                100,
                f"{SCANNERS[0]}.001",
                datetime.combine(log_date, time(23, 45)),
            )
        )
    rows += [
        (5, None, 555, "1.2.3.4", None),
        (17, BASE_DATE + timedelta(17), 556, "1.2.3.4", None),
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (day, format_log_line(log_date, victim, address))
        for day, log_date, victim, address, _ in _generate_attack_logs(rng)
    ]
    valid_line = format_log_line("2024-03-01", 100, "010.000.250.001")
    edge_cases = [
        *(
            "",
            "  ",
            ",,,,,,,,,,,",
            valid_line + ",,",
            valid_line + valid_line,
            valid_line[:40],
        ),
        *(valid_line.replace(",", "\t"), valid_line.replace('"', "'")),
        *(
            valid_line.replace('"S"', token)
            for token in ("", "S", "\U0001f600", "\U0001f600\U0001f600")
        ),
        *(
            valid_line.replace("2024-03-01", text)
            for text in ("2024-02-30", "2024-3-1", "0000-01-01", "2024-03-01 ")
        ),
        *(
            valid_line.replace('"100"', token)
            for token in (
                "4417",
                '"+007"',
                '" 7"',
                '"7.0"',
                f'"{2**63}"',
                f'"{-2**63}"',
            )
        ),
        format_log_line("2024-03-01", 100, "010.000.250.001", "blocked, then logged"),
        format_log_line("2024-03-01", 100, "010.000.250.001", "é" * 8000),
    ]
    return rows + [(day, line) for line in edge_cases for day in (6, 6, 7)]


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for day in (6, 7, 9):
        for victim, subnet in _generate_pairs(rng):
            rows.append(
                (
                    day,
                    victim,
                    subnet,
                    (8.0 if subnet.startswith("010") else 4.0) + rng.randrange(3),
                )
            )
        rows += [
            (day, victim, subnet, 6.0)
            for victim in range(900, 909)
            for subnet in (*SCANNERS, CAMPAIGNS[0][0])
        ]
        rows += [
            (day, -3, "", -2.0),
            (day, -3, "é", 0.0),
            (day, -3, "10.0.250", 1.5),
            (day, -3, SCANNERS[1], 3.0),
        ]
    return (
        rows
        + [(*row[:3], row[3] + rng.randrange(2)) for row in rng.sample(rows, 40)]
        + [(17, 101, "only", 2.0)]
    )


def _generate_rating_lines(ratings: list[tuple]) -> list[tuple]:
    edge_cases = [
        "",
        "victim,prefix,score",
        "1,a",
        "1,a,2,",
        "1,a,NaN",
        "1,a,1e999",
        "1,a,.5",
        " 1,a,2",
        "007,a b ,+2.5E-1",
    ]
    return [
        (day, f"{victim},{subnet},{score}") for day, victim, subnet, score in ratings
    ] + [(6, line) for line in edge_cases]


def _generate_list_entries(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "010.000.250 ",
        "10.0.251",
        "010.255.255",
        "011.000.000",
        "11.0.1",
        "255.255.255",
        "0.0.0",
    ]
    edge_cases += ["256.0.0", "", None]
    rows = [("no entries", 8, None, "010.000.250", 1.0)]
    for experiment, days in (
        ("007", range(6, 18)),
        ("a/b=c é%20", (6, 7, 9, 10, 14)),
        ("late", (16, 17)),
    ):
        for day in days:
            pairs = rng.sample(_generate_pairs(rng), 120) + [
                (rng.choice([100, 100, None]), subnet) for subnet in edge_cases
            ]
            rows += [
                (experiment, day, *pair, rng.choice([None, -1.0, 0.0, 1.0, 1.0, 2.5]))
                for pair in pairs
            ]
    return rows + rng.sample(rows, 50)


def _vectors(rng: random.Random, keys: list) -> list[tuple]:
    """Generate a random vector for each key, including one zero vector and one duplicate."""
    vectors = [[round(rng.gauss(0.2, 0.7), 3) for _ in range(5)] for _ in keys]
    vectors[2], vectors[-1] = [0.0] * 5, vectors[-2]
    return list(zip(keys, vectors))
