"""Run-log analytics: ingest captured run output, summarize run records, write reports.

Queries read ``run_outputs``, ``run_records`` and ``text_lines`` from a folder of
Parquet tables. Jobs read and write JSON and text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import WS
from textgraph.operators import quality as Q
from textgraph.operators import resampling
from textgraph.operators import runs as R
from textgraph.functions.text import tokens
from textgraph.operators.shifts import run_time_shifts as find_shifts
from textgraph.sinks.text import write_runs, write_summary
from textgraph.sources.runs import read_runs
from textgraph.sources.tables import load_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "run_records")


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "run_outputs")


# --- jobs ----------------------------------------------------------------------------

def summary_json(summary: DataFrame) -> DataFrame:
    """One-row ``value`` column: a JSON object mapping method to {mean, median, std, min, max}.

    The summary has one row per method, so the object is built from that small table.
    """
    entry = F.struct(F.col("method").alias("key"),
                     F.struct("mean", "median", "std", "min", "max").alias("value"))
    return summary.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry)))).alias("value"))


def timing_report_job(spark: SparkSession, inputs, out_dir: str) -> DataFrame:
    """Summary statistics of run-record JSON, written as ``summary.json``, the timing matrix
    (``timing_matrix``, JSON Lines) and the box-plot numbers (``timing_distribution``)."""
    runs = read_runs(spark, inputs)
    summary = R.timing_summary(runs)
    write_summary(summary_json(summary), f"{out_dir}/summary.json")
    R.timing_matrix(runs).orderBy("dataset").write.mode("overwrite").json(f"{out_dir}/timing_matrix")
    R.timing_distribution(runs).orderBy("method").write.mode("overwrite").json(f"{out_dir}/timing_distribution")
    return summary


def benchmark_ingest_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Run records from captured output, written as JSON Lines with totals and failure excerpts.

    Writes ``records`` (one JSON object per run), ``totals`` (runs, successful, failed and
    per-method mean successful time) and ``failure_excerpts``. Returns the records.
    """
    records = R.runs_from_logs(logs)
    write_runs(records, f"{out_dir}/records")
    stored = logs.sparkSession.read.schema(
        "run_id BIGINT, dataset STRING, method STRING, iteration INT, execution_time_seconds DOUBLE, "
        "success BOOLEAN").json(f"{out_dir}/records")
    R.run_tally(stored).write.mode("overwrite").json(f"{out_dir}/totals")
    R.failure_excerpts(logs).write.mode("overwrite").json(f"{out_dir}/failure_excerpts")
    return stored


def log_summary_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Run output straight to summary statistics: writes ``records`` (JSON Lines, one
    object per run) and ``summary.json`` (one object keyed by method)."""
    records = R.runs_from_logs(logs)
    write_runs(records, f"{out_dir}/records")
    stored = logs.sparkSession.read.schema(
        "run_id BIGINT, dataset STRING, method STRING, iteration INT, execution_time_seconds DOUBLE, "
        "success BOOLEAN").json(f"{out_dir}/records")
    summary = R.timing_summary(stored)
    write_summary(summary_json(summary), f"{out_dir}/summary.json")
    return summary


def run_records_quality_job(spark: SparkSession, inputs, out_dir: str) -> DataFrame:
    """Write issue counts (``report``) and the rows with issues, tagged (``quarantine``)."""
    records = read_runs(spark, inputs)
    report = Q.run_records_quality(records)
    report.write.mode("overwrite").json(f"{out_dir}/report")
    Q.run_records_quarantine(records).write.mode("overwrite").json(f"{out_dir}/quarantine")
    return report


def merge_records_job(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Upsert run records into the Parquet table at ``table`` (one current row per run).

    A stored row is replaced only by one with a later recorded_at, so running again on
    the same or overlapping input changes nothing. Each upload is written as a version of
    its own rows, and every tenth one compacts the table, so the work follows the upload's
    size. Read the table with ``read_current(spark, table, reduce=latest_records)``.
    """
    from textgraph.streaming.tables import committed_versions, read_current, upsert_batch
    newest = max(committed_versions(spark, table), default=0)
    upsert_batch(R.latest_records(updates), newest, table, R.latest_records)
    return read_current(spark, table, reduce=R.latest_records)


# --- queries -------------------------------------------------------------------------

def benchmark_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run records (time and success) parsed from captured run output."""
    return R.runs_from_logs(_logs(spark, folder))


def failure_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten output lines of every failed run that printed something."""
    return R.failure_excerpts(_logs(spark, folder))


def failure_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs grouped by the digit-masked shape of their last output line."""
    return R.failure_signatures(_logs(spark, folder))


def failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed run: the last good run of its method on its file, and how many failed in a row since."""
    return R.failure_history(_logs(spark, folder))


def log_timing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-method summary statistics of successful runs, straight from captured output."""
    return R.timing_summary(R.runs_from_logs(_logs(spark, folder)))


def timing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-method runs, mean, exact median, population std, min and max of successful runs."""
    return R.timing_summary(_records(spark, folder))


def timing_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean time of successful runs per input file and method."""
    return R.timing_by(_records(spark, folder), ["dataset", "method"]).drop("max_time")


def timing_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and largest time of successful runs per method and repetition."""
    return R.timing_by(_records(spark, folder), ["method", "iteration"])


def weekly_run_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Week by week, whether a method has become slower or faster on each input file."""
    return R.weekly_trend(R.latest_records(_records(spark, folder)))


def run_time_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which a method became lastingly slower or faster on an input file."""
    return find_shifts(R.latest_records(_records(spark, folder)))


def timing_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """File-by-method grid of mean successful time for hadoop, spark and linux (0.0 if none)."""
    return R.timing_matrix(_records(spark, folder))


def timing_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per method: quartiles, whiskers and outlier count."""
    return R.timing_distribution(_records(spark, folder))


def timing_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The successful runs outside their method's whiskers, tagged low or high."""
    return R.timing_outliers(_records(spark, folder))


def speedups(spark: SparkSession, folder: str) -> DataFrame:
    """How many times faster each method is than each other, from mean successful times."""
    return R.speedups(_records(spark, folder))


def speedup_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Speedups from the current row of each run, with 95% confidence intervals."""
    return resampling.speedup_intervals(R.latest_records(_records(spark, folder)))


def speedups_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """How many times faster each method is than each other method on each input file."""
    return R.speedups_by_dataset(_records(spark, folder))


def run_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, successes, failures and mean successful time per method, plus a total row."""
    return R.run_tally(_records(spark, folder))


def failure_rate_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Share of runs that did not succeed, per input file and method."""
    return R.failure_rate(_records(spark, folder))


def approx_timing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of successful time per method (KLL)."""
    return R.approx_quantiles(_records(spark, folder))


def run_records_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per run: the record with the latest recorded_at."""
    return R.latest_records(_records(spark, folder))


def run_records_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the six kinds of run-record issues, every kind present."""
    return Q.run_records_quality(_records(spark, folder))


def throughput_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each input file divided by the mean successful run time of each method."""
    lines = load_table(spark, folder, "text_lines")
    sizes = lines.groupBy("dataset").agg(F.sum(F.size(tokens("text", "unicode"))).cast("bigint").alias("tokens"))
    times = R.timing_by(_records(spark, folder), ["dataset", "method"])
    return (times.join(sizes, "dataset")
            .select("dataset", "method", "tokens", "mean_time",
                    F.when(F.col("mean_time") != 0, F.col("tokens") / F.col("mean_time")).alias("tokens_per_second")))


# --- check SQL (DuckDB) ----------------------------------------------------------

_DECIMAL_RE2 = R.DECIMAL.replace("^", "").replace("$", "")

RUNS_FROM_LOGS_CTE = f"""
lg AS (SELECT *, string_split(regexp_replace(output, '^{WS}+|{WS}+$', '', 'g'), chr(10)) AS lines FROM run_outputs),
lt AS (SELECT *, list_filter(
         list_transform(list_filter(lines, lambda l: starts_with(l, 'EXECUTION_TIME:')),
                        lambda l: regexp_replace(substring(l, 16), '^{WS}+|{WS}+$', '', 'g')),
         lambda t: regexp_full_match(t, '{_DECIMAL_RE2}')) AS times FROM lg),
recs AS (SELECT run_id, dataset, method, iteration,
                CASE WHEN exit_code = 0 AND len(times) > 0 THEN CAST(times[1] AS DOUBLE) ELSE 0.0 END
                  AS execution_time_seconds,
                exit_code = 0 AND len(times) > 0 AS success, exit_code, lines,
                regexp_replace(output, '^{WS}+|{WS}+$', '', 'g') AS stripped
         FROM lt)
"""

BENCHMARK_LOG_INGEST_SQL = f"""WITH {RUNS_FROM_LOGS_CTE}
SELECT run_id, dataset, method, iteration, execution_time_seconds, success FROM recs"""

FAILURE_EXCERPTS_SQL = f"""WITH {RUNS_FROM_LOGS_CTE},
f AS (SELECT run_id, unnest(lines[1:10]) AS line, generate_subscripts(lines[1:10], 1) AS line_no
      FROM recs WHERE NOT success AND stripped <> '')
SELECT run_id, CAST(line_no AS INTEGER) AS line_no, line FROM f"""

FAILURE_SIGNATURES_SQL = f"""WITH {RUNS_FROM_LOGS_CTE},
f AS (SELECT run_id, method, exit_code,
             coalesce(regexp_replace(regexp_replace(
               list_filter(lines, lambda l: regexp_replace(l, '^{WS}+|{WS}+$', '', 'g') <> '')[-1],
               '^{WS}+|{WS}+$', '', 'g'), '[0-9]+', '#', 'g'), '') AS signature
      FROM recs WHERE NOT success)
SELECT method, exit_code, signature, count(*) AS runs, min(run_id) AS example_run_id
FROM f GROUP BY 1, 2, 3"""

FAILURE_HISTORY_SQL = f"""WITH {RUNS_FROM_LOGS_CTE},
o AS (SELECT r.*, l.started_at AS at, row_number() OVER (PARTITION BY r.dataset, r.method ORDER BY l.started_at, r.run_id) AS place
      FROM recs r JOIN run_outputs l USING (run_id)),
p AS (SELECT *, max(CASE WHEN success THEN place END) OVER (PARTITION BY dataset, method ORDER BY place) AS last FROM o)
SELECT p.run_id, p.dataset, p.method, p.at AS started_at, s.run_id AS last_success_id, s.at AS last_success_at,
       s.execution_time_seconds AS last_success_seconds, p.place - coalesce(p.last, 0) AS failures_in_row
FROM p LEFT JOIN o s ON s.dataset = p.dataset AND s.method = p.method AND s.place = p.last WHERE NOT p.success"""

LOG_TIMING_SUMMARY_SQL = f"""WITH {RUNS_FROM_LOGS_CTE}
SELECT method, count(*) AS runs, avg(execution_time_seconds) AS mean,
       quantile_cont(execution_time_seconds, 0.5) AS median, stddev_pop(execution_time_seconds) AS std,
       min(execution_time_seconds) AS min, max(execution_time_seconds) AS max
FROM recs WHERE success GROUP BY method"""

_OK = "success AND execution_time_seconds IS NOT NULL"

TIMING_REPORT_SQL = f"""SELECT method, count(*) AS runs, avg(execution_time_seconds) AS mean,
       quantile_cont(execution_time_seconds, 0.5) AS median, stddev_pop(execution_time_seconds) AS std,
       min(execution_time_seconds) AS min, max(execution_time_seconds) AS max
FROM run_records WHERE {_OK} GROUP BY method"""

TIMING_BY_DATASET_SQL = f"""SELECT dataset, method, count(*) AS runs, avg(execution_time_seconds) AS mean_time
FROM run_records WHERE {_OK} GROUP BY 1, 2"""

TIMING_BY_ITERATION_SQL = f"""SELECT method, iteration, count(*) AS runs, avg(execution_time_seconds) AS mean_time,
       max(execution_time_seconds) AS max_time
FROM run_records WHERE {_OK} GROUP BY 1, 2"""

TIMING_MATRIX_SQL = f"""SELECT dataset,
       coalesce(avg(execution_time_seconds) FILTER (WHERE method = 'hadoop'), 0.0) AS hadoop,
       coalesce(avg(execution_time_seconds) FILTER (WHERE method = 'spark'), 0.0) AS spark,
       coalesce(avg(execution_time_seconds) FILTER (WHERE method = 'linux'), 0.0) AS linux
FROM run_records WHERE {_OK} GROUP BY dataset"""

TIMING_DISTRIBUTION_SQL = f"""WITH ok AS (SELECT method, execution_time_seconds AS t FROM run_records WHERE {_OK}),
q AS (SELECT method, count(*) AS runs, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median,
             quantile_cont(t, 0.75) AS q3 FROM ok GROUP BY method),
w AS (SELECT q.*, least(coalesce((SELECT min(t) FROM ok WHERE ok.method = q.method AND t >= q1 - 1.5 * (q3 - q1)), q1), q1)
               AS whisker_low,
             greatest(coalesce((SELECT max(t) FROM ok WHERE ok.method = q.method AND t <= q3 + 1.5 * (q3 - q1)), q3), q3)
               AS whisker_high FROM q)
SELECT method, runs, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM ok WHERE ok.method = w.method AND (t < whisker_low OR t > whisker_high)) AS outliers
FROM w"""

TIMING_OUTLIERS_SQL = f"""WITH ok AS (SELECT * FROM run_records WHERE {_OK}),
q AS (SELECT method, quantile_cont(execution_time_seconds, 0.25) AS q1,
             quantile_cont(execution_time_seconds, 0.75) AS q3 FROM ok GROUP BY method),
w AS (SELECT method,
             least(coalesce((SELECT min(execution_time_seconds) FROM ok WHERE ok.method = q.method
                             AND execution_time_seconds >= q1 - 1.5 * (q3 - q1)), q1), q1) AS lo,
             greatest(coalesce((SELECT max(execution_time_seconds) FROM ok WHERE ok.method = q.method
                             AND execution_time_seconds <= q3 + 1.5 * (q3 - q1)), q3), q3) AS hi FROM q)
SELECT ok.run_id, ok.method, ok.dataset, ok.execution_time_seconds,
       CASE WHEN execution_time_seconds < lo THEN 'low' ELSE 'high' END AS side
FROM ok JOIN w USING (method) WHERE execution_time_seconds < lo OR execution_time_seconds > hi"""

SPEEDUPS_SQL = f"""WITH m AS (SELECT method, avg(execution_time_seconds) AS mean FROM run_records WHERE {_OK} GROUP BY 1)
SELECT a.method, b.method AS other, CASE WHEN a.mean <> 0 THEN b.mean / a.mean END AS speedup
FROM m a JOIN m b ON a.method <> b.method"""

SPEEDUPS_BY_DATASET_SQL = f"""WITH m AS (
  SELECT dataset, method, avg(execution_time_seconds) AS mean FROM run_records WHERE {_OK} GROUP BY 1, 2)
SELECT a.dataset, a.method, b.method AS other, CASE WHEN a.mean <> 0 THEN b.mean / a.mean END AS speedup
FROM m a JOIN m b ON a.dataset = b.dataset AND a.method <> b.method"""

RUN_TALLY_SQL = """SELECT method, count(*) AS runs, count(*) FILTER (WHERE success) AS successful,
       count(*) FILTER (WHERE success IS NOT TRUE) AS failed,
       avg(execution_time_seconds) FILTER (WHERE success AND execution_time_seconds IS NOT NULL) AS mean_time
FROM run_records GROUP BY ROLLUP (method)"""

FAILURE_RATE_BY_DATASET_SQL = """SELECT dataset, method, count(*) AS runs,
       count(*) FILTER (WHERE success IS NOT TRUE) AS failed,
       count(*) FILTER (WHERE success IS NOT TRUE) / count(*) AS failure_rate
FROM run_records GROUP BY 1, 2"""

RUN_RECORDS_MERGE_SQL = """SELECT DISTINCT ON (run_id) run_id, dataset, method, iteration, execution_time_seconds,
       success, started_at, recorded_at
FROM run_records ORDER BY run_id, recorded_at DESC"""

WEEKLY_RUN_TIME_TREND_SQL = f"""WITH r AS ({RUN_RECORDS_MERGE_SQL}),
w AS (SELECT dataset, method, CAST(date_trunc('week', started_at) AS DATE) AS week_start, count(*) AS runs,
             quantile_cont(execution_time_seconds, 0.5) AS median_time FROM r WHERE {_OK} GROUP BY ALL),
p AS (SELECT *, lag(median_time) OVER (PARTITION BY dataset, method ORDER BY week_start) AS previous_median FROM w)
SELECT *, median_time / nullif(previous_median, 0) - 1 AS change FROM p"""

THROUGHPUT_BY_METHOD_SQL = f"""WITH s AS (
  SELECT dataset, sum(len(list_filter(regexp_split_to_array(text, '{WS}+'), lambda t: t <> ''))) AS tokens
  FROM text_lines GROUP BY dataset),
t AS (SELECT dataset, method, avg(execution_time_seconds) AS mean_time FROM run_records WHERE {_OK} GROUP BY 1, 2)
SELECT t.dataset, t.method, CAST(s.tokens AS BIGINT) AS tokens, t.mean_time,
       CASE WHEN t.mean_time <> 0 THEN s.tokens / t.mean_time END AS tokens_per_second
FROM t JOIN s USING (dataset)"""

RUN_RECORDS_QUALITY_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, recorded_at) AS copy,
         max(recorded_at) OVER (PARTITION BY run_id) AS latest FROM run_records),
c AS (SELECT
  count(*) FILTER (WHERE iteration IS NULL OR execution_time_seconds IS NULL OR success IS NULL) AS null_field,
  count(*) FILTER (WHERE method NOT IN ('hadoop', 'spark', 'linux')) AS odd_method,
  count(*) FILTER (WHERE success AND execution_time_seconds <= 0) AS zero_time_success,
  count(*) FILTER (WHERE copy > 1) AS repeat,
  count(*) FILTER (WHERE copy = 1 AND recorded_at < latest) AS superseded,
  count(*) FILTER (WHERE recorded_at > started_at + INTERVAL 1 HOUR) AS late FROM r)
SELECT 'null_field' AS issue, null_field AS n FROM c UNION ALL SELECT 'odd_method', odd_method FROM c
UNION ALL SELECT 'zero_time_success', zero_time_success FROM c UNION ALL SELECT 'repeat', repeat FROM c
UNION ALL SELECT 'superseded', superseded FROM c UNION ALL SELECT 'late', late FROM c"""


def run_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the run-time model on successful records and score every one of them."""
    from textgraph.operators.model import fit_run_time_model, flag_slow_runs, run_time_features
    features = run_time_features(_records(spark, folder), load_table(spark, folder, "text_lines"))
    return flag_slow_runs(fit_run_time_model(features), features)


def run_records_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run records with any quality issue, each tagged with its issues."""
    return Q.run_records_quarantine(_records(spark, folder))

RUN_RECORDS_QUARANTINE_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, recorded_at) AS copy,
         max(recorded_at) OVER (PARTITION BY run_id) AS latest FROM run_records),
t AS (SELECT run_id, dataset, method, iteration, execution_time_seconds, success, started_at, recorded_at,
        list_filter([
          CASE WHEN iteration IS NULL OR execution_time_seconds IS NULL OR success IS NULL THEN 'null_field' END,
          CASE WHEN method NOT IN ('hadoop', 'spark', 'linux') THEN 'odd_method' END,
          CASE WHEN success AND execution_time_seconds <= 0 THEN 'zero_time_success' END,
          CASE WHEN copy > 1 THEN 'repeat' END,
          CASE WHEN recorded_at < latest THEN 'superseded' END,
          CASE WHEN recorded_at > started_at + INTERVAL 1 HOUR THEN 'late' END], lambda x: x IS NOT NULL) AS issues
      FROM r)
SELECT * FROM t WHERE len(issues) > 0"""
