"""Training and calibration rows for classifiers of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(documents: DataFrame, labels: DataFrame, label: str,
             value: str = "text") -> DataFrame:
    """``doc_id, <value>, label`` of documents with a 0/1 label.

    Ids with contradicting labels and null ids are left out; repeated rows of
    either table count once.
    """
    agreed = (labels.where(f"doc_id is not null and {label} in (0, 1)")
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
              .where("label = _most").select("doc_id", "label"))
    return documents.select("doc_id", value).join(agreed, "doc_id")


def possibly_labelled(documents: DataFrame, labels: DataFrame, slot_bits: int = 26) -> DataFrame:
    """Documents without most of those that ``labels`` does not name.

    Ids are hashed to a bitmap of ``2 ** slot_bits`` bits (8 MB), which every
    task gets. No named document is lost; of the others, those that share a bit
    with a named one stay, so a join with the labels must follow.
    """

    def slot() -> Column:
        return F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << slot_bits))

    bitmaps = (labels.where("doc_id is not null")
               .groupBy(F.bitmap_bucket_number(slot()).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot())).alias("_bits")))
    place = F.bitmap_bit_position(slot()).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    marked = documents.select("doc_id", "text", F.bitmap_bucket_number(slot()).alias("_at"),
                              place.alias("_place"))
    bit = F.expr("getbit(cast(_byte as int), _place % 8)")
    return (marked.join(F.broadcast(bitmaps), F.col("_at") == F.col("_bucket"))
            .withColumn("_byte", byte).where(bit == 1).select("doc_id", "text"))


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed remainder per document: the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


class Logistic:
    """Logistic regression on a few features, fitted by Newton's method."""

    def __init__(self, weights: np.ndarray, center: np.ndarray, scale: np.ndarray):
        self.weights, self.center, self.scale = weights, center, scale

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> "Logistic":
        features = np.asarray(features, float)
        center = features.mean(0) if len(labels) else np.zeros(features.shape[1])
        scale = (features.std(0) if len(labels) else np.zeros(features.shape[1])) + 1e-9
        x = np.c_[np.ones(len(labels)), (features - center) / scale]
        ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - labels) + ridge @ weights
            curve = (x.T * (p * (1 - p) + 1e-6)) @ x + ridge
            step = np.linalg.solve(curve, slope)
            weights -= step / max(1.0, float(np.abs(step).max()) / 2)
        return cls(weights, center, scale)

    def predict(self, features: np.ndarray) -> np.ndarray:
        x = (np.asarray(features, float) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))
