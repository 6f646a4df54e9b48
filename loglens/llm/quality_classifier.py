"""Text quality by compression against good and bad examples.

Two zstandard raw-content dictionaries hold slices of texts labelled good and
bad. The difference of a text's two compressed sizes, as a share of its length,
is turned into the probability that it is good by a logistic curve fitted on
labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .compression import DictionarySizes, raw_dictionary
from .logistic import fit_logistic, probability
from .sampling import labelled_texts


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the curve's intercept and slopes."""

    bad: bytes
    good: bytes
    curve: tuple[float, ...]
    level: int = 6
    chunk_bytes: int = 512

    def sizes(self) -> DictionarySizes:
        return DictionarySizes([self.bad, self.good], self.level, self.chunk_bytes)


def size_difference(sizes: DictionarySizes, text: str | None) -> float:
    """(size under bad - size under good) / bytes; 0 for an empty or null text."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    bad, good = sizes.of(data)
    return (bad - good) / len(data)


def fit_quality(rows: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
                per_label: int = 900) -> QualityModel:
    """Fit on at most ``per_label`` texts of each label (1 good, 0 bad).

    Half of them fill the dictionaries, the other half sets the curve, weighted
    by how common each label is among all ``rows``. If a label is missing the
    curve is flat at the share of good labels (0.5 without any).
    """
    counts = {int(r[label]): r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    texts = labelled_texts(rows, label, key, text, per_label)
    half = {k: len(texts.get(k, [])) // 2 for k in (0, 1)}
    bad, good = (raw_dictionary(texts.get(k, [])[:half[k]], slice_bytes=200) for k in (0, 1))
    if min(len(bad), len(good)) < 8:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(b"no example", b"no example", (float(np.log(share / (1 - share))), 0.0))
    sizes = QualityModel(bad, good, (0.0, 0.0)).sizes()
    features, labels, weights = [], [], []
    for k in (0, 1):
        rest = texts[k][half[k]:]
        for value in rest:
            features.append([size_difference(sizes, value)])
            labels.append(k)
            weights.append(counts[k] / len(rest))
    return QualityModel(bad, good, fit_logistic(features, labels, weights))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that the row's whole text is good.

    An empty or null text shows no difference and gets the curve's value there.
    A column named ``score`` in ``docs`` is replaced; all else stays as it is.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = model.sizes()
        for batch in batches:
            yield pa.array([probability(model.curve, [size_difference(sizes, v.as_py())]) for v in batch], pa.float64())

    return docs.withColumn("score", scored(F.col(text)))
