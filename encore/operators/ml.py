"""Churn model: features, a repeatable stratified split, a random forest and its metrics.

Everything runs on the executors: the features are DataFrame aggregates, the
split ranks rows by a seeded hash with the global numbering of
``encore.operators.ids`` (no single-task window), and the forest is MLlib's.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.expr import as_date, norm_status
from encore.operators.base import distinct_payments
from encore.operators.ids import assign_ids
from encore.session import stable
from encore.sources.tables import Dataset

FEATURES = ["age", "market_id", "days_active", "avg_minutes", "failed_payments"]
MISSING_AGE = -1.0  # stands for an unknown age; trees split it off like any value
TRAINING_ROWS_PER_TASK = 250_000


def churn_features(ds: Dataset, as_of) -> DataFrame:
    """One feature row and churn label per subscription of an existing customer.

    ``avg_minutes`` and ``failed_payments`` are per customer over all time (0
    when absent); ``days_active`` runs to the end, or to ``as_of`` when open;
    churn is 0 only for status active.
    """
    mins = ds.activity.groupBy("customer_id").agg(F.avg("minutes").alias("avg_minutes"))
    failed = (distinct_payments(ds, "failed").groupBy("subscription_id").agg(F.count(F.lit(1)).alias("_n"))
              .join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id")
              .groupBy("customer_id").agg(F.sum("_n").alias("failed_payments")))
    subs = ds.subscriptions.join(ds.customers.select("customer_id", "age", "market_id"), "customer_id")
    rows = subs.join(mins, "customer_id", "left").join(failed, "customer_id", "left")
    return rows.select(
        "subscription_id", "customer_id", "age", "market_id",
        F.datediff(F.coalesce("end_date", as_date(as_of)), "start_date").cast("int").alias("days_active"),
        F.coalesce("avg_minutes", F.lit(0.0)).cast("double").alias("avg_minutes"),
        F.coalesce("failed_payments", F.lit(0)).cast("bigint").alias("failed_payments"),
        F.when(norm_status("status") == "active", 0).otherwise(1).cast("int").alias("churn"))


def _round_half_up(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def stratified_split(df: DataFrame, label: str = "churn", key: str = "subscription_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (train/test): ``round(test_size x n)`` rows of each class go to test.

    Rows are ranked by a seeded 64-bit hash of ``key`` within their class, so
    the same rows and seed give the same split whatever the row order or
    partitioning.  Only the per-class counts (one row per class) reach the
    driver.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    numbered = assign_ids(hashed, [label, "_h", key], start=0, id_col="_pos")
    counts = sorted((r[label], r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect())
    share = Decimal(str(test_size))
    cond = F.lit(False)
    offset = 0
    for value, n in counts:
        k = _round_half_up(share * n)
        cond = cond | ((F.col(label) == F.lit(value)) & (F.col("_pos") < F.lit(offset + k)))
        offset += n
    return numbered.withColumn("split", F.when(cond, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_pos")


def model_input(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Feature columns as doubles, an unknown age as ``MISSING_AGE``."""
    return df.withColumns({c: F.col(c).cast("double") for c in features}).withColumn(
        "age", F.coalesce(F.col("age"), F.lit(MISSING_AGE)))


def train_churn_model(train: DataFrame, trees: int = 100, depth: int = 6, seed: int = 42,
                      label: str = "churn", features: list[str] = FEATURES) -> PipelineModel:
    """Fit a random forest (``trees`` trees, depth at most ``depth``) on the training rows.

    The forest keeps each row in memory with its weight in every tree, about ten
    times its stored size, and reads a whole partition of them in one task.  So
    the rows are dealt out by their number, not by their bytes.
    """
    count, rows = train.count(), model_input(train, features)
    if count > TRAINING_ROWS_PER_TASK:
        rows = rows.repartition(max(-(-count // TRAINING_ROWS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth,
                                    seed=seed, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[assembler, forest]).fit(stable(rows))


def predict_churn(model: PipelineModel, df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (1 when probability > 0.5)."""
    scored = model.transform(model_input(df, features))
    prob = vector_to_array("probability")[1]
    return scored.withColumn("probability", prob).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")).drop("features", "rawPrediction")


def classification_metrics(pred: DataFrame, label: str = "churn", prediction: str = "prediction") -> DataFrame:
    """Accuracy and per-class, macro and weighted precision, recall and F1 of binary predictions.

    Built from four confusion counts in one aggregate.  Precision of a class
    never predicted is 0; F1 is 0 when precision + recall is 0.
    Columns: metric, precision, recall, f1, support.
    """
    y, p = F.col(label), F.col(prediction)
    cm = pred.agg(*[F.count_if((y == a) & (p == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    n = {f"{a}{b}": F.col(f"n{a}{b}") for a in (0, 1) for b in (0, 1)}
    sup = {0: n["00"] + n["01"], 1: n["10"] + n["11"]}
    tp = {0: n["00"], 1: n["11"]}
    pred_n = {0: n["00"] + n["10"], 1: n["01"] + n["11"]}
    prec = {c: ratio(tp[c], pred_n[c]) for c in (0, 1)}
    rec = {c: ratio(tp[c], sup[c]) for c in (0, 1)}
    f = {c: f1(prec[c], rec[c]) for c in (0, 1)}
    total = sup[0] + sup[1]
    acc = ratio(tp[0] + tp[1], total)

    def row(name, pr, rc, ff, s):
        return F.struct(F.lit(name).alias("metric"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), ff.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(m):
        return ratio(m[0] * sup[0] + m[1] * sup[1], total)

    rows = F.array(
        row("0", prec[0], rec[0], f[0], sup[0]), row("1", prec[1], rec[1], f[1], sup[1]),
        row("macro avg", (prec[0] + prec[1]) / 2, (rec[0] + rec[1]) / 2, (f[0] + f[1]) / 2, total),
        row("weighted avg", weighted(prec), weighted(rec), weighted(f), total),
        row("accuracy", acc, acc, acc, total))
    return cm.select(F.explode(rows).alias("r")).select("r.*")


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Impurity-based importance of each feature in the fitted forest (they sum to 1).

    The importances are model metadata (one number per feature), not data.
    """
    values = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame([(name, float(v)) for name, v in zip(FEATURES, values)],
                                 "feature string, importance double")


@dataclass
class ChurnModelReport:
    """A fitted churn model with its held-out predictions, metrics and importances."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    importances: DataFrame


def train_and_evaluate(features: DataFrame, trees: int = 100, depth: int = 6, seed: int = 42,
                       test_size: float = 0.2) -> ChurnModelReport:
    """Split, fit on the training part, and evaluate on the held-out part."""
    split = stable(stratified_split(features, "churn", "subscription_id", test_size, seed))
    model = train_churn_model(split.where(F.col("split") == "train"), trees, depth, seed)
    pred = predict_churn(model, split.where(F.col("split") == "test"))
    return ChurnModelReport(model, pred, classification_metrics(pred),
                            feature_importances(model, features.sparkSession))
