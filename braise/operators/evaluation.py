"""Evaluation of binary scores: thresholds, confusion counts, curves and areas.

All metrics start from distributed aggregates.  The curves need cumulative
counts over the distinct scores, highest first.  Instead of one window over
every distinct score (a single task), distinct scores are split into ranges
at approximate quantiles; running sums are taken inside each range, and the
totals of the higher ranges (one small row per range) are added as offsets.
A point's predecessor on a curve is its cumulative count minus its own, so no
global ``lag`` is needed either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def apply_threshold(scores: DataFrame, threshold: float = 0.3, prob: str = "fire_probability",
                    out: str = "predicted_fire") -> DataFrame:
    """Predict 1 when the score is at least ``threshold`` (a score equal to it counts)."""
    return scores.withColumn(out, (F.col(prob) >= F.lit(threshold)).cast("int"))


def _counts(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return pred.agg(F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                    F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))


def confusion_matrix(pred: DataFrame, actual: str = "INCENDIE", predicted: str = "predicted_fire") -> DataFrame:
    """Rows per (actual, predicted) pair; all four pairs are present, empty ones with 0."""
    return _counts(pred, actual, predicted).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, rows)").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def accuracy_metrics(pred: DataFrame, actual: str = "INCENDIE", predicted: str = "predicted_fire") -> DataFrame:
    """Accuracy, and balanced accuracy as the mean recall over the classes present."""
    c = _counts(pred, actual, predicted)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    neg, pos = F.col("tn") + F.col("fp"), F.col("tp") + F.col("fn")
    rec0 = F.when(neg > 0, F.col("tn") / neg)
    rec1 = F.when(pos > 0, F.col("tp") / pos)
    classes = (neg > 0).cast("int") + (pos > 0).cast("int")
    balanced = F.when(classes > 0, (F.coalesce(rec0, F.lit(0.0)) + F.coalesce(rec1, F.lit(0.0))) / classes)
    return c.select(F.when(n > 0, (F.col("tn") + F.col("tp")) / n).alias("accuracy"),
                    balanced.alias("balanced_accuracy"))


def classification_report(pred: DataFrame, actual: str = "INCENDIE", predicted: str = "predicted_fire") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means; 0/0 gives 0."""
    c = _counts(pred, actual, predicted)

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    c = c.select("*", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 (tn + fp).alias("s0"), (tp + fn).alias("s1"))

    def f_score(p, r):
        return ratio(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    c = c.select("*", f_score("p0", "r0").alias("f0"), f_score("p1", "r1").alias("f1"))
    s = F.col("s0") + F.col("s1")

    def weighted(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), s)

    def row(label, p, r, f1, support):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    col = F.col
    return c.select(F.explode(F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2, s),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), s),
    )).alias("r")).select("r.*")


def cumulative_counts(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability",
                      by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: its positives and negatives, and the totals at or above it.

    Also carries the overall totals ``P`` and ``N``.  With ``by``, every group
    (there are few, such as years) has counts and totals of its own.
    """
    per = (scores.where(F.col(score).isNotNull())
           .groupBy(*by, F.col(score).cast("double").alias("threshold"))
           .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    splits = per.agg(F.percentile_approx("threshold", [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    bounds = sorted(set(splits or []))
    cuts = [-float("inf")] + (bounds or [0.0]) + [float("inf")]
    ranged = Bucketizer(splits=cuts, inputCol="threshold", outputCol="__range", handleInvalid="keep").transform(per)
    # Highest scores first: the running sum inside a range plus the totals of all higher ranges.
    inside = Window.partitionBy(*by, "__range").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumns({"__tp": F.sum("pos").over(inside), "__fp": F.sum("neg").over(inside)})
    totals = ranged.groupBy(*by, "__range").agg(F.sum("pos").alias("__rp"), F.sum("neg").alias("__rn"))
    higher = Window.partitionBy(*by).orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__range", F.coalesce(F.sum("__rp").over(higher), F.lit(0)).alias("__op"),
                            F.coalesce(F.sum("__rn").over(higher), F.lit(0)).alias("__on"),
                            F.sum("__rp").over(Window.partitionBy(*by)).alias("P"),
                            F.sum("__rn").over(Window.partitionBy(*by)).alias("N"))
    out = ranged.join(F.broadcast(offsets), [*by, "__range"])
    return out.select(*by, "threshold", "pos", "neg", (F.col("__tp") + F.col("__op")).cast("long").alias("tp"),
                      (F.col("__fp") + F.col("__on")).cast("long").alias("fp"),
                      F.col("P").cast("long"), F.col("N").cast("long"))


def roc_curve(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability") -> DataFrame:
    """False and true positive rate at every distinct score, plus the start point (0, 0)."""
    cum = cumulative_counts(scores, label, score)
    pts = cum.select("threshold", F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                     F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    start = scores.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def roc_auc(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability") -> DataFrame:
    """Trapezoid area under the ROC curve; ties count one half.  NULL when a class is absent."""
    cum = cumulative_counts(scores, label, score)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    area = F.sum(F.when(both, (F.col("neg") / F.col("N")) * ((F.col("tp") - F.col("pos")) + F.col("tp"))
                        / (F.lit(2.0) * F.col("P"))))
    agg = cum.agg(area.alias("a"), F.max("P").alias("P"), F.max("N").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("a")).alias("roc_auc"))


def _pr_points(cum: DataFrame) -> DataFrame:
    """Points of the precision-recall curve down to the highest score with full recall."""
    full = cum.where((F.col("P") > 0) & (F.col("tp") == F.col("P"))).agg(F.max("threshold")).first()[0]
    pts = cum.where((F.col("P") > 0) & (F.col("threshold") >= F.lit(full)))
    prev_n = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    return pts.select(
        "threshold", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
        F.when(prev_n > 0, (F.col("tp") - F.col("pos")) / prev_n).otherwise(F.lit(1.0)).alias("__prev_p"),
        ((F.col("tp") - F.col("pos")) / F.col("P")).alias("__prev_r"))


def pr_curve(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability") -> DataFrame:
    """Precision and recall per distinct score, plus the end point (recall 0, precision 1)."""
    pts = _pr_points(cumulative_counts(scores, label, score)).select("threshold", "precision", "recall")
    end = scores.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def average_precision(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability") -> DataFrame:
    """Sum over the curve of the recall step times the precision.  NULL without positives."""
    pts = _pr_points(cumulative_counts(scores, label, score))
    return pts.agg(F.sum((F.col("recall") - F.col("__prev_r")) * F.col("precision")).alias("average_precision"))


def pr_auc(scores: DataFrame, label: str = "INCENDIE", score: str = "fire_probability") -> DataFrame:
    """Trapezoid area under the precision-recall curve, end point included.  NULL without positives."""
    pts = _pr_points(cumulative_counts(scores, label, score))
    step = (F.col("recall") - F.col("__prev_r")) * (F.col("precision") + F.col("__prev_p")) / F.lit(2.0)
    return pts.agg(F.sum(step).alias("pr_auc"))


def score_histogram(scores: DataFrame, bins: int = 50, score: str = "fire_probability") -> DataFrame:
    """Counts in ``bins`` equal bins over the observed range; the last bin holds the maximum."""
    spark = scores.sparkSession
    lo, hi, n = scores.agg(F.min(score), F.max(score), F.count(score)).first()
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows long")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    near = F.least(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    # Rounding can put a score that equals an edge on its wrong side, so the edges themselves decide.
    b = (F.when(F.col(score) < F.lit(lo) + (near - 1) * F.lit(width), near - 1)
         .when((F.col(score) >= F.lit(lo) + near * F.lit(width)) & (near < bins), near + 1).otherwise(near))
    counts = scores.where(F.col(score).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def top_risk(scores: DataFrame, k: int, score: str = "fire_probability",
             ties: tuple[str, ...] = ("LAMBX", "LAMBY", "DATE")) -> DataFrame:
    """The ``k`` highest scores, ties broken by the listed columns, ranked 1..k.

    ``orderBy(...).limit(k)`` keeps at most ``k`` rows per partition before the
    final merge, so only ``k`` rows are ever ranked in one place.
    """
    order = [F.col(score).desc()] + [F.col(c).asc() for c in ties]
    top = scores.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def holdout_report(pred: DataFrame, actual: str = "INCENDIE", predicted: str = "predicted_fire",
                   score: str = "fire_probability") -> DataFrame:
    """Quality of scored, thresholded rows as (metric, value) rows.

    Accuracy, balanced accuracy, ROC area and average precision, then
    precision, recall, F1 and support of every classification-report row
    (``precision_1``, ``recall_macro avg``, ...).  Each part is one small
    aggregate; persist ``pred`` first when it is costly to recompute.
    """
    acc = accuracy_metrics(pred, actual, predicted).selectExpr(
        "stack(2, 'accuracy', accuracy, 'balanced_accuracy', balanced_accuracy) as (metric, value)")
    auc = roc_auc(pred, actual, score).select(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    ap = average_precision(pred, actual, score).select(F.lit("average_precision").alias("metric"),
                                                        F.col("average_precision").alias("value"))
    rep = classification_report(pred, actual, predicted)
    parts = [F.struct(F.concat(F.lit(f"{m}_"), F.col("label")).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in ("precision", "recall", "f1", "support")]
    per_class = rep.select(F.explode(F.array(*parts)).alias("m")).select("m.*")
    return acc.unionByName(auc).unionByName(ap).unionByName(per_class)
