"""Streaming jobs: restart from the checkpoint without losing or double-counting rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from textgraph.operators.runs import latest_records
from textgraph.operators.text import word_count
from textgraph.sources.tables import TABLE_SCHEMAS, load_table
from textgraph.streaming.records import start_records_upsert
from textgraph.streaming.sources import stream_parquet
from textgraph.streaming.tables import read_current
from textgraph.streaming.windows import final_windows, start_windowed_run_times
from textgraph.streaming.word_count import latest_counts, start_word_count_stream
from tests.conftest import folder, rows_of


def _split(src: str, order: str, out_dir, parts: int) -> list[str]:
    """Write the table as ``parts`` files in ``order``, returning their paths."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        p = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _run(query):
    query.awaitTermination()


def test_word_count_stream_survives_restart(spark, data_root, tmp_path):
    src = f"{folder(data_root, 'sf0.001')}/text_lines.parquet"
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(src, "line_id", staged, 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for f in files[:2]:
        f.rename(incoming / f.name)
    stream = stream_parquet(spark, str(incoming), TABLE_SCHEMAS["text_lines"], max_files_per_trigger=1)
    _run(start_word_count_stream(stream, table, ckpt, compact_every=2))
    for f in files[2:]:
        f.rename(incoming / f.name)
    stream = stream_parquet(spark, str(incoming), TABLE_SCHEMAS["text_lines"], max_files_per_trigger=1)
    _run(start_word_count_stream(stream, table, ckpt, compact_every=2))
    _run(start_word_count_stream(stream, table, ckpt, compact_every=2))
    got = rows_of(tuple(r) for r in read_current(spark, table, reduce=latest_counts).collect())
    lines = load_table(spark, folder(data_root, "sf0.001"), "text_lines")
    expected = rows_of(tuple(r) for r in word_count(lines, "text", "unicode", by=["dataset"]).collect())
    assert got == expected


def test_records_upsert_stream_survives_restart(spark, data_root, tmp_path):
    src = f"{folder(data_root, 'odd')}/run_records.parquet"
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(src, "recorded_at", staged, 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = TABLE_SCHEMAS["run_records"]
    files[0].rename(incoming / files[0].name)
    _run(start_records_upsert(stream_parquet(spark, str(incoming), schema, 1), table, ckpt, compact_every=2))
    for f in files[1:]:
        f.rename(incoming / f.name)
    # The first file arrives again under a new name, as a re-sent upload would.
    pq.write_table(pq.read_table(incoming / files[0].name), incoming / "resent.parquet")
    _run(start_records_upsert(stream_parquet(spark, str(incoming), schema, 1), table, ckpt, compact_every=2))
    got = rows_of(tuple(r) for r in read_current(spark, table, reduce=latest_records).collect())
    expected = rows_of(tuple(r) for r in latest_records(load_table(spark, folder(data_root, "odd"),
                                                                   "run_records")).collect())
    assert got == expected


def test_windowed_run_times_emits_closed_windows(spark, data_root, tmp_path):
    from textgraph.plans.streams import WINDOWED_RUN_TIMES_SQL
    from tests.conftest import duck
    path = folder(data_root, "sf0.001")
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(f"{path}/run_records.parquet", "recorded_at", staged, 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    schema = TABLE_SCHEMAS["run_records"]
    files[0].rename(incoming / files[0].name)
    _run(start_windowed_run_times(stream_parquet(spark, str(incoming), schema, 1), out, ckpt))
    for f in files[1:]:
        f.rename(incoming / f.name)
    _run(start_windowed_run_times(stream_parquet(spark, str(incoming), schema, 1), out, ckpt))
    closed = spark.read.parquet(out)
    assert closed.count() > 0
    assert closed.groupBy("window_start", "method").count().where("count > 1").count() == 0
    got = rows_of(tuple(r) for r in final_windows(spark, out, load_table(spark, path, "run_records")).collect())
    assert got == rows_of(duck(path, WINDOWED_RUN_TIMES_SQL, ["run_records"]))


def test_windowed_run_times_ignores_late_records(spark, tmp_path):
    import pyarrow as pa
    import datetime as dt
    # Made-up run records: one on time, one within the allowance, one too late.
    t = dt.datetime(2026, 2, 1, 0, 30, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    rows = [
        (1, "d", "spark", 1, 10.0, True, t, t + 0.1 * h),
        (2, "d", "spark", 1, 20.0, True, t, t + 2.4 * h),
        (3, "d", "spark", 1, 99.0, True, t, t + 2.6 * h),
        (4, "d", "spark", 1, 5.0, True, t + 5 * h, t + 5.1 * h),
    ]
    names = ["run_id", "dataset", "method", "iteration", "execution_time_seconds", "success", "started_at",
             "recorded_at"]
    cols = list(zip(*rows))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for i, part in enumerate([slice(0, 2), slice(2, 4)]):
        table = pa.table({n: list(c[part]) for n, c in zip(names, cols)})
        pq.write_table(table, incoming / f"part-{i}.parquet")
    source = stream_parquet(spark, str(incoming), TABLE_SCHEMAS["run_records"], 1)
    _run(start_windowed_run_times(source, str(tmp_path / "w"), str(tmp_path / "c")))
    batch = spark.read.parquet(str(incoming))
    got = sorted((r.window_start.hour, r.runs, r.mean_time, r.max_time)
                 for r in final_windows(spark, str(tmp_path / "w"), batch).collect())
    assert got == [(0, 2, 15.0, 20.0), (5, 1, 5.0, 5.0)]


def test_recommendations_follow_changed_lists(spark, tmp_path):
    import random
    import pyarrow as pa
    from tests.plain_models import parse_line, recommend
    from textgraph.streaming.recommendations import current_recommendations, start_recommendation_stream
    # Made-up friend lists: users send theirs again and again, with friends added, removed and repeated.
    pick = random.Random(4)
    lines = [f"{pick.randrange(12)}\t{','.join(str(pick.randrange(16)) for _ in range(pick.choice([0, 2, 4, 9])))}" for _ in range(60)]
    lines[7:9] = ["x\t1,2", ""]
    table = pa.table({"line_id": list(range(60)), "source": ["s"] * 60, "line": lines})
    incoming, ends = tmp_path / "incoming", [5, 6, 20, 45, 60]
    incoming.mkdir()
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        pq.write_table(table.slice(start, end - start), incoming / f"part-{i}.parquet")
        if i == 3:  # lines that arrive again, an outdated one among them
            pq.write_table(table.slice(0, 30), incoming / "sent-again.parquet")
        source = stream_parquet(spark, str(incoming), TABLE_SCHEMAS["friend_lines"], 1)
        _run(start_recommendation_stream(source, str(tmp_path / "tables"), str(tmp_path / "ckpt"), compact_every=3))
        last = {row[0]: row for row in map(parse_line, lines[:end]) if row}
        found = {r.user_id: r.recommendations for r in current_recommendations(spark, str(tmp_path / "tables")).collect()}
        assert found == recommend(last.values())


def test_unchanged_friends_are_not_paired_again(spark):
    from textgraph.streaming.recommendations import changed_pairs
    rows = spark.createDataFrame([(1, [2, 3, 4, 5], [2, 3, 4, 6]), (7, [8, 9], [9, 8])], "user_id BIGINT, old ARRAY<BIGINT>, friends ARRAY<BIGINT>")
    assert {tuple(r) for r in changed_pairs(rows).collect()} == {
        (1, 5, 0, -1), (1, 6, 0, 1), *((x, 5, -1, 0) for x in (2, 3, 4)), *((x, 6, 1, 0) for x in (2, 3, 4))}
