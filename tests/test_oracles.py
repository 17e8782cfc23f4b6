"""Every query that has check SQL, compared row for row with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from textgraph.plans import friends, runlogs, shards, streams, wordcount
from tests.conftest import duck, folder, rows_of

TABLES = ["text_lines", "friend_lines", "evidence_lines", "pair_count_lines", "scored_list_lines",
          "report_cohort", "run_outputs", "run_records", "pair_count_files", "pair_count_file_lines"]

# Queries whose check SQL is shared with another query computing the same table.
SHARED_SQL = {
    ("streams", "streaming_word_count"): wordcount.WORD_COUNT_BY_DATASET_SQL,
    ("streams", "streaming_records_upsert"): runlogs.RUN_RECORDS_MERGE_SQL,
}


def _cases():
    cases = []
    for mod in (wordcount, friends, shards, runlogs, streams):
        short = mod.__name__.rsplit(".", 1)[1]
        for name in dir(mod):
            sql = getattr(mod, name.upper() + "_SQL", None)
            fn = getattr(mod, name)
            if sql is not None and callable(fn) and not name.startswith("_"):
                cases.append(pytest.param(fn, sql, id=f"{short}.{name}"))
        for (m, name), sql in SHARED_SQL.items():
            if m == short:
                cases.append(pytest.param(getattr(mod, name), sql, id=f"{short}.{name}"))
    return cases


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", _cases())
def test_matches_check_sql(spark, data_root, which, fn, sql):
    path = folder(data_root, which)
    got = rows_of(tuple(r) for r in fn(spark, path).collect())
    expected = rows_of(duck(path, sql, TABLES))
    assert got == expected
