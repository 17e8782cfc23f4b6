"""Validation reports: one count per kind of defect, plus a quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.functions.ids import digits_only, parse_id
from textgraph.functions.text import strip_ws

ADJACENCY_ISSUES = ["blank", "bad_user", "field_count", "empty_item", "bad_item",
                    "repeated_friend", "self_friend", "split_user", "one_sided"]

RUN_RECORD_ISSUES = ["null_field", "odd_method", "zero_time_success", "repeat", "superseded", "late"]

STANDARD_METHODS = ["hadoop", "spark", "linux"]


def _issue_table(counts: DataFrame, issues: list[str]) -> DataFrame:
    """Turn a one-row frame with a column per issue into ``issue, n`` rows, all issues present."""
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).cast("bigint").alias("n"))
        for i in issues])).alias("r"))
    return stacked.select("r.issue", "r.n")


def adjacency_line_issues(lines: DataFrame) -> DataFrame:
    """Per raw line: its line-level issue (or null) and item-level defect counts."""
    stripped = strip_ws(F.col("line"))
    fields = F.split(stripped, "\t", -1)
    user_text = strip_ws(F.get(fields, 0))
    items = F.transform(F.split(F.get(fields, 1), ",", -1), lambda x: strip_ws(x))
    two = F.size(fields) == 2
    issue = (F.when(stripped == "", "blank")
             .when(~digits_only(user_text) | parse_id(user_text).isNull(), "bad_user")
             .when(F.size(fields) >= 3, "field_count"))
    return lines.select(
        "line_id", "line", issue.alias("issue"),
        F.when(two, F.size(F.filter(items, lambda x: x == ""))).otherwise(0).alias("empty_items"),
        F.when(two, F.size(F.filter(items, lambda x: (x != "") & ~digits_only(x)))).otherwise(0).alias("bad_items"))


def adjacency_quality(lines: DataFrame, adj: DataFrame, one_sided: DataFrame) -> DataFrame:
    """``issue, n`` for the nine adjacency defects (see ``ADJACENCY_ISSUES``)."""
    per_line = adjacency_line_issues(lines)
    line_counts = per_line.agg(
        F.count_if(F.col("issue") == "blank").alias("blank"),
        F.count_if(F.col("issue") == "bad_user").alias("bad_user"),
        F.count_if(F.col("issue") == "field_count").alias("field_count"),
        F.sum(F.when(F.col("issue").isNull() | (F.col("issue") == "field_count"), F.col("empty_items")))
         .alias("empty_item"),
        F.sum(F.when(F.col("issue").isNull() | (F.col("issue") == "field_count"), F.col("bad_items")))
         .alias("bad_item"))
    row_counts = adj.agg(
        F.sum(F.size("friends") - F.size(F.array_distinct("friends"))).alias("repeated_friend"),
        F.sum(F.size(F.filter("friends", lambda f: f == F.col("user_id")))).alias("self_friend"))
    split = (adj.groupBy("user_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
             .agg(F.count(F.lit(1)).alias("split_user")))
    sided = one_sided.agg(F.count(F.lit(1)).alias("one_sided"))
    merged = (line_counts.unionByName(row_counts, allowMissingColumns=True)
              .unionByName(split, allowMissingColumns=True).unionByName(sided, allowMissingColumns=True)
              .agg(*[F.max(c).alias(c) for c in ADJACENCY_ISSUES]))
    return _issue_table(merged, ADJACENCY_ISSUES)


def adjacency_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected or truncated lines: ``line_id, issue, line``."""
    return adjacency_line_issues(lines).where(F.col("issue").isNotNull()).select("line_id", "issue", "line")


def run_record_issues(records: DataFrame) -> DataFrame:
    """Every stored row with an ``issues`` array (empty when the row is clean).

    ``repeat`` marks every copy of a row beyond the first; ``superseded`` marks rows
    whose run has a later recorded_at; ``late`` marks rows recorded more than an hour
    after the run started. Identical rows are first counted (with partial
    aggregation), so no run or row, however often repeated, is gathered in one task;
    the copies are expanded again afterwards, numbered 1..m in ``_copy``.
    """
    cols = records.columns
    distinct = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    latest = records.groupBy("run_id").agg(F.max("recorded_at").alias("_latest"))
    tagged = (distinct.join(latest, "run_id")
              .select(*cols, "_latest", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias("_copy")))
    flags = [
        ("null_field", F.col("iteration").isNull() | F.col("execution_time_seconds").isNull()
         | F.col("success").isNull()),
        ("odd_method", ~F.col("method").isin(*STANDARD_METHODS)),
        ("zero_time_success", F.coalesce(F.col("success") & (F.col("execution_time_seconds") <= 0), F.lit(False))),
        ("repeat", F.col("_copy") > 1),
        ("superseded", F.col("recorded_at") < F.col("_latest")),
        ("late", F.col("recorded_at") > F.col("started_at") + F.expr("INTERVAL 1 HOUR")),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull())
    return tagged.select(*cols, "_copy", issues.alias("issues"))


def run_records_quarantine(records: DataFrame) -> DataFrame:
    """Rows with at least one issue, tagged with their issues."""
    return run_record_issues(records).where(F.size("issues") > 0).drop("_copy")


def run_records_quality(records: DataFrame) -> DataFrame:
    """``issue, n`` for the six run-record defects (see ``RUN_RECORD_ISSUES``).

    ``superseded`` counts distinct rows, so copies of a superseded row count once.
    """
    tagged = run_record_issues(records)
    def has(name):
        return F.array_contains("issues", name)

    counts = tagged.agg(
        F.count_if(has("null_field")).alias("null_field"),
        F.count_if(has("odd_method")).alias("odd_method"),
        F.count_if(has("zero_time_success")).alias("zero_time_success"),
        F.count_if(has("repeat")).alias("repeat"),
        F.count_if(has("superseded") & (F.col("_copy") == 1)).alias("superseded"),
        F.count_if(has("late")).alias("late"))
    return _issue_table(counts, RUN_RECORD_ISSUES)
