"""Shifts in run times against every possible way to cut a series."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

from textgraph.operators.shifts import run_time_shifts

SCHEMA = "dataset STRING, method STRING, started_at TIMESTAMP, execution_time_seconds DOUBLE, success BOOLEAN"
MONDAY = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.timezone.utc)


def best_cuts(weeks):
    """First weeks of the new stretches, from trying all sets of cuts of a list of weekly times."""
    logs = [[math.log(t) for t in week] for week in weeks]
    means, n = [sum(w) / len(w) for w in logs], sum(map(len, logs))
    variance = sum((x - m) ** 2 for w, m in zip(logs, means) for x in w) / (n - len(logs))

    def cost(cuts):
        total = 0.0
        for i, j in zip((0, *cuts), (*cuts, len(logs))):
            centre = sum(map(sum, logs[i:j])) / sum(map(len, logs[i:j]))
            total += sum(len(w) * (m - centre) ** 2 for w, m in zip(logs[i:j], means[i:j])) + 3 * variance * math.log(n)
        return total

    return min((c for size in range(len(logs)) for c in combinations(range(1, len(logs)), size)), key=cost)


def test_cuts_are_the_best_of_all(spark):
    pick = random.Random(4)
    series = {"planted": [[pick.gauss(30 if w < 4 else 45, 1) for _ in range(6)] for w in range(9)],
              "steady": [[pick.gauss(30, 1) for _ in range(6)] for _ in range(9)]}
    for i in range(12):
        series[f"random {i}"] = [[math.exp(pick.gauss(level, 0.3)) for _ in range(pick.randint(1, 5))] for level in
                                 (pick.choice((2.0, 2.5)) for _ in range(7))]
    rows = [(name, "spark", MONDAY + datetime.timedelta(weeks=w), t, True) for name, weeks in series.items() for w, week in enumerate(weeks) for t in week]
    odd = [("planted", "spark", MONDAY, 0.0, True), ("planted", "spark", MONDAY, None, True), ("planted", "spark", MONDAY, 900.0, False),
           ("single", "spark", MONDAY, 1.0, True), ("single", "spark", MONDAY + datetime.timedelta(weeks=1), 50.0, True)]
    found = run_time_shifts(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    weeks_of = {name: tuple(sorted((r.week_start - MONDAY.date()).days // 7 for r in found if r.dataset == name)) for name in [*series, "single"]}
    assert weeks_of == {name: best_cuts(weeks) for name, weeks in series.items()} | {"single": ()}
    assert weeks_of["planted"] == (4,) and weeks_of["steady"] == () and any(weeks_of[f"random {i}"] for i in range(12))
    shift = next(r for r in found if r.dataset == "planted")
    assert shift.runs == 30 and abs(shift.time_before - 30) < 1 and abs(shift.time_after - 45) < 1
    assert math.isclose(shift.change, shift.time_after / shift.time_before - 1)


def test_no_runs(spark):
    assert run_time_shifts(spark.createDataFrame([], SCHEMA)).collect() == []
