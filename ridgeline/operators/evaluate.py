"""Classification and regression measures from (label, prediction) tables.

Counts are aggregated by Spark; only the confusion table, one row per pair of
classes, reaches the driver to derive the per-class measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and accuracy, the share of rows whose prediction equals the label."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy")
    )


def confusion_matrix(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts by actual and predicted class: label, prediction, n."""
    return pairs.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Accuracy, confusion counts, per-class precision, recall, F1 and false-positive rate, and Cohen's kappa."""
    cells = {(r["label"], r["prediction"]): r["n"] for r in confusion_matrix(pairs, label, prediction).collect()}
    classes = sorted({c for pair in cells for c in pair if c is not None})
    total = sum(cells.values())
    correct = sum(n for (a, p), n in cells.items() if a == p)
    per_class = {}
    expected = 0.0
    for c in classes:
        tp = cells.get((c, c), 0)
        actual = sum(n for (a, _), n in cells.items() if a == c)
        predicted = sum(n for (_, p), n in cells.items() if p == c)
        fp, fn = predicted - tp, actual - tp
        tn = total - tp - fp - fn
        precision = tp / predicted if predicted else None
        recall = tp / actual if actual else None
        f1 = 2 * precision * recall / (precision + recall) if precision and recall else (0.0 if precision is not None and recall is not None else None)
        per_class[c] = {"precision": precision, "recall": recall, "f1": f1,
                        "false_positive_rate": fp / (fp + tn) if fp + tn else None}
        expected += (actual / total) * (predicted / total) if total else 0.0
    observed = correct / total if total else None
    kappa = (observed - expected) / (1 - expected) if total and expected < 1 else None
    return {
        "n": total, "accuracy": observed, "kappa": kappa,
        "confusion": [{"label": a, "prediction": p, "n": n} for (a, p), n in sorted(cells.items(), key=repr)],
        "per_class": per_class,
    }
