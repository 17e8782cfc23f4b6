"""Bootstrap intervals of speedups against resampling in one process."""

import numpy as np
import pytest

from textgraph.operators import resampling

SCHEMA = "run_id STRING, method STRING, success BOOLEAN, execution_time_seconds DOUBLE"


def plain_interval(times: np.ndarray, others: np.ndarray) -> tuple[float, float]:
    random = np.random.default_rng(9)
    means = [random.choice(t, (40_000, len(t))).mean(1) for t in (times, others)]
    return tuple(np.quantile(means[1] / means[0], [0.025, 0.975]))


@pytest.fixture(scope="module")
def times() -> dict[str, np.ndarray]:
    random = np.random.default_rng(5)
    return {"spark": random.gamma(4, 3, 90), "hadoop": random.gamma(3, 20, 40), "one run": np.array([7.0])}


@pytest.mark.parametrize("block", [1_000_000, 16])
def test_intervals_equal_plain_resampling(spark, times, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    monkeypatch.setattr(resampling, "DRAWS", 50)
    rows = [(f"{m} {i}", m, True, float(t)) for m, values in times.items() for i, t in enumerate(values)]
    rows += [("a", "spark", False, 1.0), ("b", "spark", True, None), ("c", "spark", True, 0.0), ("d", "spark", None, 5.0),
             ("e", "spark", True, float("nan")), ("f", "spark", True, float("inf")), ("g", "never succeeds", False, 1.0)]
    found = resampling.speedup_intervals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.method, r.other) for r in found} == {(a, b) for a in times for b in times if a != b}
    for r in found:
        low, high = plain_interval(times[r.method], times[r.other])
        assert (r.runs, r.other_runs) == (len(times[r.method]), len(times[r.other]))
        assert r.speedup == pytest.approx(times[r.other].mean() / times[r.method].mean())
        assert r.low <= r.high and abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)

    again = resampling.speedup_intervals(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    ends = lambda result: {(r.method, r.other): (r.low, r.high) for r in result}
    assert ends(again) == ends(found)


def test_no_runs_give_no_intervals(spark):
    assert resampling.speedup_intervals(spark.createDataFrame([], SCHEMA)).count() == 0
