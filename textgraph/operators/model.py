"""A run-time model: predict a successful run's time from its input file, method and
iteration, and flag runs much slower than predicted.

The model is a Spark ML pipeline fitted on the cluster: log(time) is regressed on the
method (one-hot, after folding case and blanks), the log of the input file's token
count, their interaction (each method scales differently with input size) and the
repetition number (warm-up). Token counts come from the corpus lines by Spark.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.functions.text import tokens
from textgraph.operators.runs import successful_runs


def dataset_tokens(lines: DataFrame) -> DataFrame:
    """``dataset, tokens``: token count of every corpus file."""
    return lines.groupBy("dataset").agg(F.sum(F.size(tokens("text", "unicode"))).cast("bigint").alias("tokens"))


def run_time_features(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Successful records with positive time, joined to their file's size, with model inputs."""
    ok = successful_runs(records).where(F.col("execution_time_seconds") > 0)
    return (ok.join(dataset_tokens(lines), "dataset", "left")
            .withColumn("method_key", F.lower(F.trim(F.col("method"))))
            .withColumn("log_tokens", F.log1p(F.coalesce(F.col("tokens"), F.lit(0)).cast("double")))
            .withColumn("iteration_f", F.coalesce(F.col("iteration"), F.lit(1)).cast("double"))
            .withColumn("label", F.log(F.col("execution_time_seconds"))))


def run_time_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="method_key", outputCol="method_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_idx"], outputCols=["method_vec"], dropLast=False),
        VectorAssembler(inputCols=["log_tokens"], outputCol="size_vec"),
        Interaction(inputCols=["method_vec", "size_vec"], outputCol="method_size"),
        VectorAssembler(inputCols=["method_vec", "method_size", "log_tokens", "iteration_f"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0),
    ])


def fit_run_time_model(features: DataFrame) -> PipelineModel:
    return run_time_pipeline().fit(features)


def flag_slow_runs(model: PipelineModel, features: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each run with its predicted time, the ratio actual/predicted, and ``slow`` when above ``factor``."""
    scored = model.transform(features)
    predicted = F.exp(F.col("prediction"))
    return scored.select("run_id", "dataset", "method", "iteration", "execution_time_seconds",
                         predicted.alias("predicted_seconds"),
                         (F.col("execution_time_seconds") / predicted).alias("ratio"),
                         (F.col("execution_time_seconds") > predicted * factor).alias("slow"))
