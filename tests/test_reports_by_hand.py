"""Test reports on small synthetic inputs against hand-computed results, independently of the reference SQL."""

import math
from datetime import date, datetime, time, timedelta

import pytest
from foreblock.queries import backtests, blacklists, logs
from tests.made_up import BASE_DATE, format_log_line, write_tables
from tests.support import rows


@pytest.fixture
def report(spark, tmp_path):
    return lambda report_fn, **tables: rows(
        report_fn(spark, write_tables(tmp_path, **tables))
    )


def make_attack_row(
    day: int,
    victim_id: int,
    attacker_ip: str,
    log_date: date | None = None,
    hour: int | None = None,
) -> tuple:
    log_date = log_date or BASE_DATE + timedelta(day)
    return (
        day,
        log_date,
        victim_id,
        attacker_ip,
        None if hour is None else datetime.combine(log_date, time(hour)),
    )


def entries(
    experiment: str, victim_id: int, *subnets: str, day: int = 6
) -> list[tuple]:
    """Build the rows of one blacklist, ranking the subnets in the order given."""
    return [
        (experiment, day, victim_id, subnet, -float(position))
        for position, subnet in enumerate(subnets)
    ]


def rated(victim_id: int, subnets: str, score: float = 1.0) -> list[tuple]:
    return [(6, victim_id, subnet, score) for subnet in subnets]


def test_cidr_blocks(report):
    subnets = [
        "10.0.1",
        "010.000.002",
        "10.0.3",
        "10.0.4",
        "10.0.5",
        "10.0.6",
        "10.0.7",
        "10.0.8",
        "10.0.8",
        "junk",
    ]
    blocks = report(
        blacklists.list_cidr_blocks,
        list_entries=entries("x", 1, *subnets, "10.255.255", "11.0.0"),
    )
    expected_sizes = {
        "10.0.1.0/24": 1,
        "10.0.2.0/23": 2,
        "10.0.4.0/22": 4,
        "10.0.8.0/24": 1,
    }
    assert dict(block[3:] for block in blocks) == expected_sizes | {
        "10.255.255.0/24": 1,
        "11.0.0.0/24": 1,
    }


def test_early_warning_sources(report):
    attacks = [
        make_attack_row(1, 1, "a.1"),
        make_attack_row(1, 2, "a.2"),
        make_attack_row(3, 3, "a.1"),
        make_attack_row(9, 3, "a.1"),
        make_attack_row(5, 4, "a.1"),
    ]
    expected = [
        (1, 1, 1, 2, 3.0),
        (2, 1, 1, 2, 3.0),
        (3, 1, 0, 0, None),
        (4, 2, 1, 0, None),
    ]
    assert (
        report(
            logs.early_warning_sources,
            attack_logs=[*attacks, make_attack_row(2, 4, "b.1")],
        )
        == expected
    )


def test_clock_guard_prevents_miss_caused_by_stale_date(report):
    attacks = [make_attack_row(4, 1, f"{subnet}.1") for subnet in "abcdefghij"]
    attacks += [
        make_attack_row(5, 1, "z.1"),
        make_attack_row(5, 1, "z.1", date(2000, 1, 1)),
        make_attack_row(6, 1, "z.2"),
    ]
    first_day = [
        row
        for row in report(backtests.clock_guard_backtest, attack_logs=attacks)
        if row[1] == 6
    ]
    assert first_day == [("guarded", 6, 10, 1, 1), ("trusting", 6, 10, 0, 0)]


def test_miss_breakdown(report):
    training_attacks = [
        *(make_attack_row(5, 1, f"{subnet}.1") for subnet in "abcdefghijk"),
        make_attack_row(5, 2, "x.1"),
    ]
    target_attacks = [
        *(
            make_attack_row(6, 1, attacker_ip)
            for attacker_ip in ("a.1", "a.2", "k.1", "x.1", "new.1")
        ),
        make_attack_row(6, 3, "a.1"),
    ]
    outcomes = {
        row[1]: row[2]
        for row in report(
            backtests.miss_breakdown, attack_logs=training_attacks + target_attacks
        )
        if row[0] == 6
    }
    assert outcomes == {
        "hit": 2,
        "cut": 1,
        "seen_elsewhere": 1,
        "new_subnet": 1,
        "new_victim": 1,
    }


def test_padded_blacklists(report):
    attacks = [
        make_attack_row(1, 3, "old.1"),
        make_attack_row(15, 1, "z.1"),
        make_attack_row(16, 1, "a.1"),
        make_attack_row(16, 2, "z.1"),
    ]
    last_day = [
        row[1:]
        for row in report(blacklists.padded_blacklists, attack_logs=attacks)
        if row[0] == 17
    ]
    assert last_day[:2] == [(1, "a", "own", 1), (1, "z", "own", 2)]
    assert last_day[2:] == [
        (2, "a", "global", 2),
        (2, "z", "own", 1),
        (3, "a", "global", 2),
        (3, "z", "global", 1),
    ]


def test_firewall_deltas_skip_days_without_blacklists(report):
    list_entries = [
        *entries("x", 1, "a", "b"),
        *entries("x", 2, "a"),
        *entries("x", 1, "b", "c", day=8),
    ]
    deltas = [
        row[1:] for row in report(blacklists.firewall_deltas, list_entries=list_entries)
    ]
    assert deltas[:3] == [(6, 1, "a", "add"), (6, 1, "b", "add"), (6, 2, "a", "add")]
    assert deltas[3:] == [
        (8, 1, "a", "remove"),
        (8, 1, "c", "add"),
        (8, 2, "a", "remove"),
    ]


def test_tuning_selects_low_alpha_for_victim_with_recurring_attacker(report):
    # Attacks aged 2, 3 and 4 days outweigh one aged 0 at alpha 0.3 (1.07 vs. 1), but not at 0.4 (0.71 vs. 1).
    attacks = [make_attack_row(day, 1, "z.1") for day in (1, 2, 3, 6, 12, 13, 14, 17)]
    attacks += [
        make_attack_row(day, 1, f"{subnet}{day}.1")
        for day in (5, 16)
        for subnet in "abcdefghij"
    ]
    expected = [(1, 0.3, 2, 2, 1), (2, 0.9, 0, 0, 0)]
    assert (
        report(
            backtests.tuned_alpha_per_victim,
            attack_logs=[*attacks, make_attack_row(3, 2, "q.1")],
        )
        == expected
    )


def test_same_day_warnings_require_minimum_prior_reports_from_other_victims(report):
    hour_by_victim = {1: 1, 2: 2, 3: 2, 4: 3, 5: 4, 6: None}
    attacks = [
        make_attack_row(5, 5, "a.1"),
        make_attack_row(6, 1, "a.2", hour=2),
        *(make_attack_row(6, v, "a.1", hour=h) for v, h in hour_by_victim.items()),
    ]
    first_day = [
        row
        for row in report(backtests.same_day_sharing_backtest, attack_logs=attacks)
        if row[1] == 6
    ]
    assert first_day == [(1, 6, 7, 1, 3, 1), (3, 6, 7, 1, 1, 1), (10, 6, 7, 1, 0, 0)]


def test_signed_ranks_average_ties_and_exclude_zero_differences(report):
    differences = {1: 3, 2: 1, 3: -1, 4: 0}
    attacks = [
        make_attack_row(6, v, f"{'a' if d > 0 else 'b'}.{host}")
        for v, d in differences.items()
        for host in range(abs(d))
    ]
    list_entries = [
        entry
        for v in differences
        for entry in (*entries("x", v, "a"), *entries("y", v, "b"))
    ]
    result = report(
        backtests.experiment_significance,
        attack_logs=attacks,
        list_entries=list_entries + entries("z", 9, "a"),
    )
    assert result == [("x", "y", 4, 2, 1, 1, 0.75, pytest.approx(3 / math.sqrt(13.5)))]


def test_ranking_quality(report):
    attacks = [
        make_attack_row(6, 1, attacker_ip)
        for attacker_ip in ("b.1", "b.2", "c.1", "unlisted.1")
    ] + [make_attack_row(6, 2, "a.1")]
    list_entries = [
        *entries("x", 1, "a", "b", "c"),
        *entries("x", 2, "b"),
        *entries("x", 3, "a"),
    ]
    first_day, second_day, *_ = report(
        backtests.ranking_quality, attack_logs=attacks, list_entries=list_entries
    )
    dcg = 1 / math.log2(3) + 1 / 2
    assert first_day[2:] == pytest.approx(
        (2, 1 / 4, (1 / 2 + 2 / 3) / 6, dcg / (1 + dcg) / 2)
    )
    assert second_day == ("x", 7, 0, None, None, None)


def test_service_trends(report):
    attacks = [
        (1, 1, "a.1"),
        (1, 1, "a.2"),
        (6, 1, "a.1"),
        (6, 2, "a.1"),
        (6, 2, "b.1"),
        (7, 1, "a.2"),
    ]
    lines = [
        (day, format_log_line("2024-03-01", victim_id, attacker_ip))
        for day, victim_id, attacker_ip in attacks
    ]
    trends = {row[0]: row[3:] for row in report(logs.service_trends, log_lines=lines)}
    assert list(trends) == list(range(6, 13))
    assert (trends[6], trends[7], trends[12]) == (
        (2, 2, 1, 0.4, 5.0),
        (1, 1, 1, 0.4, 2.5),
        (0, 0, 0, 0.2, 0.0),
    )
