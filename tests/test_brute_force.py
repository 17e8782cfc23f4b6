"""Queries without check SQL, checked against plain-Python models or exact results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from textgraph.plans import friends, runlogs, wordcount
from tests.conftest import folder
from tests.plain_models import (DIGITS, components, parse_line, parse_line_text, recommend,
                                   text_id_key)

FOLDERS = ["sf0.001", "odd"]


def _table(root, which, name):
    return pq.read_table(f"{folder(root, which)}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("which", FOLDERS)
def test_text_id_recommendations(spark, data_root, which):
    rows = [r for r in (parse_line_text(x["line"]) for x in _table(data_root, which, "friend_lines")) if r]
    expected = recommend(rows, key=text_id_key)
    got = {r.user_id: r.recommendations for r in
           friends.friend_recommendations_text_ids(spark, folder(data_root, which)).collect()}
    assert got == expected


@pytest.mark.parametrize("which", FOLDERS)
def test_components(spark, data_root, which):
    rows = [r for r in (parse_line(x["line"]) for x in _table(data_root, which, "friend_lines")) if r]
    expected = components(rows)
    got = {r.user_id: (r.component, r.size) for r in
           friends.friend_components(spark, folder(data_root, which)).collect()}
    assert got == expected


@pytest.mark.parametrize("which", FOLDERS)
def test_recommendation_explanations(spark, data_root, which):
    path = folder(data_root, which)
    rows = [r for r in (parse_line(x["line"]) for x in _table(data_root, which, "friend_lines")) if r]
    cohort = {x["user_id"] for x in _table(data_root, which, "report_cohort")}
    top = [r for r in friends.top_candidates(spark, path).collect() if r.user_id in cohort]
    got = {(r.user_id, r.rank): (r.candidate, r.mutual, r.via) for r in
           friends.recommendation_explanations(spark, path).collect()}
    assert len(got) == len(top)
    for r in top:
        via = sorted({u for u, fr in rows
                      if (r.user_id in fr and r.candidate in fr and r.user_id != r.candidate)
                      or (r.user_id == r.candidate and fr.count(r.user_id) >= 2)})
        assert got[(r.user_id, r.rank)] == (r.candidate, r.mutual, via)
        assert len(via) <= r.mutual


@pytest.mark.parametrize("which", FOLDERS)
def test_adjacency_quality(spark, data_root, which):
    lines = _table(data_root, which, "friend_lines")
    n = Counter()
    parsed = []
    for x in lines:
        s = x["line"].strip()
        if not s:
            n["blank"] += 1
            continue
        fields = s.split("\t")
        u = fields[0].strip()
        if not DIGITS.fullmatch(u) or int(u) >= 2 ** 63:
            n["bad_user"] += 1
            continue
        if len(fields) >= 3:
            n["field_count"] += 1
        if len(fields) == 2:
            for item in fields[1].split(","):
                it = item.strip()
                if not it:
                    n["empty_item"] += 1
                elif not DIGITS.fullmatch(it):
                    n["bad_item"] += 1
        parsed.append(parse_line(x["line"]))
    by_user = Counter(u for u, _ in parsed)
    n["split_user"] = sum(1 for c in by_user.values() if c > 1)
    listed = defaultdict(set)
    for u, fr in parsed:
        seen = set()
        for f in fr:
            if f in seen:
                n["repeated_friend"] += 1
            seen.add(f)
            if f == u:
                n["self_friend"] += 1
            else:
                listed[u].add(f)
    n["one_sided"] = sum(1 for u, fs in listed.items() for f in fs if u not in listed.get(f, set()))
    got = {r.issue: r.n for r in friends.adjacency_quality(spark, folder(data_root, which)).collect()}
    assert got == {k: n.get(k, 0) for k in got} and len(got) == 9


def test_approx_distinct_words(spark, data_root):
    path = folder(data_root, "odd")
    exact = {r.dataset: r.distinct_words for r in wordcount.dataset_text_profile(spark, path).collect()
             if r.tokens > 0}
    est = {r.dataset: r.distinct_words_estimate for r in
           wordcount.approx_distinct_words_by_dataset(spark, path).collect()}
    assert exact.keys() == est.keys()
    for d, v in exact.items():
        assert abs(est[d] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_top_words(spark, data_root, which):
    path = folder(data_root, which)
    exact = {r.word: r["count"] for r in wordcount.word_count_unicode(spark, path).collect()}
    total = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    got = {r.word: r.estimated_count for r in wordcount.approx_top_words(spark, path).collect()}
    assert len(got) == min(100, len(exact))
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.001 * total
        assert exact[w] >= c - 0.002 * total
    for w, v in exact.items():
        if v > c + 0.002 * total:
            assert w in got


def test_tuple_style_lines(spark, data_root):
    rows = wordcount.tuple_style_lines(spark, folder(data_root, "odd")).collect()
    assert rows and all(r.line == repr((r.word, r["count"])) for r in rows)


def test_tuple_style_escapes(spark):
    # Made-up words covering each quoting and escaping rule of the tuple format.
    words = ["cat", "it's", 'say "hi"', "both ' \"", "back\\slash", "tab\there", "zero​width", "ünï", "🙂", "\x00"]
    df = spark.createDataFrame([(w, 1) for w in words], "word STRING, count BIGINT")
    from textgraph.functions.text import python_tuple_repr
    got = [r.line for r in df.select(python_tuple_repr("word", "count").alias("line")).collect()]
    assert got == [repr((w, 1)) for w in words]


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_timing_quantiles(spark, data_root, which):
    recs = _table(data_root, which, "run_records")
    times = defaultdict(list)
    for r in recs:
        if r["success"] and r["execution_time_seconds"] is not None:
            times[r["method"]].append(r["execution_time_seconds"])
    got = {r.method: r for r in runlogs.approx_timing_quantiles(spark, folder(data_root, which)).collect()}
    assert got.keys() == times.keys()
    for m, ts in times.items():
        ts.sort()
        n = len(ts)
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert ts[lo - 1] <= got[m][col] <= ts[hi - 1]


def test_run_time_model_holds_out(spark, data_root):
    from pyspark.sql import functions as F
    from textgraph.operators.model import fit_run_time_model, flag_slow_runs, run_time_features
    from textgraph.sources.tables import load_table
    path = folder(data_root, "sf0.01")
    feats = run_time_features(load_table(spark, path, "run_records"), load_table(spark, path, "text_lines"))
    held = F.pmod(F.xxhash64("run_id"), F.lit(5)) == 0
    model = fit_run_time_model(feats.where(~held))
    scored = flag_slow_runs(model, feats.where(held)).collect()
    errors = sorted(abs(math.log(r.ratio)) for r in scored)
    assert len(errors) > 50
    # Half of the held-out runs are predicted within 25% of their time.
    assert errors[len(errors) // 2] < math.log(1.25)


def test_word_count_laws(spark, data_root):
    lines = _table(data_root, "odd", "text_lines")
    spaces = sum(x["text"].count(" ") for x in lines)
    got = wordcount.word_count_space(spark, folder(data_root, "odd")).collect()
    assert sum(r["count"] for r in got) == len(lines) + spaces
    uni = wordcount.word_count_unicode(spark, folder(data_root, "odd")).collect()
    assert all(r.word and not re.search(r"\s", r.word) for r in uni)


@pytest.mark.parametrize("which", FOLDERS)
def test_quarantines_agree_with_reports(spark, data_root, which):
    path = folder(data_root, which)
    report = {r.issue: r.n for r in friends.adjacency_quality(spark, path).collect()}
    held = Counter(r.issue for r in friends.adjacency_quarantine(spark, path).collect())
    assert {k: held.get(k, 0) for k in ("blank", "bad_user", "field_count")} == \
        {k: report[k] for k in ("blank", "bad_user", "field_count")}
    recs = _table(data_root, which, "run_records")
    methods = {"hadoop", "spark", "linux"}
    flagged = [r for r in recs if r["iteration"] is None or r["execution_time_seconds"] is None
               or r["success"] is None or r["method"] not in methods
               or (r["recorded_at"] - r["started_at"]).total_seconds() > 3600]
    got = runlogs.run_records_quarantine(spark, path).collect()
    assert len(got) >= len(flagged)
    assert all(r.issues for r in got)
