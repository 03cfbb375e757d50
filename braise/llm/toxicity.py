"""Toxicity by compression distance: how many bytes a window saves if the compressor also knows toxic text.

One zstandard dictionary is trained on ordinary text, another on what recurs
in toxic text.  Every word of a document is compressed with the first alone
and with both.  The share of words with large savings gives the score,
calibrated on labelled documents that no dictionary has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A window is a word; longer runs without a space are cut.
WINDOW = re.compile(rb"[^ \t-\r]{1,64}")
#: Follows each window, so that zstandard codes the block instead of storing it as it is.
FILLER = b" " + b"\0" * 40
LEVEL = 3
#: Bytes saved from which a window counts, two features each.
STEPS = (2, 3, 4, 5)
#: Windows whose savings a worker remembers.
REMEMBERED = 1_000_000
#: Labelled texts beyond this length are left out of the fit, which bounds what the driver holds.
LONGEST_SAMPLE = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; without dictionaries, every text gets the score of the bias alone."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    bias: float


def windows(text: str | None) -> list[bytes]:
    return WINDOW.findall((text or "").lower().encode())


def _train(samples: list[bytes], size: int) -> bytes:
    """Dictionary content for ``samples``; samples that fit into ``size`` are taken as they are."""
    whole = b" ".join(dict.fromkeys(samples))
    if len(whole) <= size or len(samples) < 100:
        return whole[:size]
    return zstandard.train_dictionary(size, [b" " + s + b" " for s in samples], k=32, d=6).as_bytes()


class Savings(dict):
    """Bytes that the toxic dictionary saves on a window, computed on first use."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._plain = self._compressor(model.ordinary)
        self._informed = self._compressor(model.ordinary + b" " + model.toxic)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        padded = b" " + window + FILLER
        saved = self[window] = len(self._plain.compress(padded)) - len(self._informed.compress(padded))
        return saved

    def features(self, text: str | None) -> np.ndarray:
        """How many different windows save as much as each step: first on a log scale, then the root of their share."""
        found = set(windows(text))
        saved = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        large = np.array([np.count_nonzero(saved >= step) for step in STEPS])
        return np.concatenate([np.log1p(large), np.sqrt(large / max(1, len(found)))])


def _fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights and bias of a ridge logistic regression, by Newton's method; ``rows`` are row weights."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (rows * (p * (1 - p) + 1e-9))[:, None]).T @ x / rows.sum() + penalty,
                               x.T @ (rows * (y - p)) / rows.sum() - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit_toxicity(texts: list[str], toxic: list[int], prior: float,
                 ordinary_size: int = 4096, toxic_size: int = 2048) -> ToxicityModel:
    """Train dictionaries on every other text and calibrate on the rest.

    ``prior`` is the share of toxic documents that the scores assume.  If a
    class is absent, every text gets the prior as its score.
    """
    words = [windows(t) for t in texts]
    label = np.array(toxic, dtype=float)
    learn = {k: [w for w, y in zip(words[::2], toxic[::2]) if y == k] for k in (0, 1)}
    bias = float(np.log(prior / (1 - prior)))
    if not learn[0] or not learn[1] or len(set(toxic[1::2])) < 2:
        return ToxicityModel(b"", b"", (), bias)
    # A word counts once after each different word, so that copies of a document do not make its words frequent.
    seen = {k: Counter(w for _, w in {pair for d in docs for pair in zip([b"", *d], d)}) for k, docs in learn.items()}
    # Words that recur in toxic documents, at ten times the rate of ordinary ones.
    often = max(4, 0.015 * len(learn[1]))
    telling = {w for w, n in seen[1].items()
               if n >= often and n / len(learn[1]) >= 10 * seen[0][w] / len(learn[0])}
    model = ToxicityModel(_train([w for d in learn[0][:1000] for w in d], ordinary_size),
                          _train([w for d in learn[1] for w in d if w in telling], toxic_size), (), bias)
    savings = Savings(model)
    x, y = np.array([savings.features(t) for t in texts[1::2]]), label[1::2]
    rows = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    *weights, bias = _fit_logistic(x, y, rows).tolist()
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights), bias)


class Scorer:
    """Scores texts from 0 to 1 in one task."""

    def __init__(self, model: ToxicityModel):
        self._bias, self._weights = model.bias, np.array(model.weights)
        self._savings = Savings(model) if model.weights else None

    def __call__(self, text: str | None) -> float:
        z = self._bias + (float(self._savings.features(text) @ self._weights) if self._savings is not None else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_of = Scorer(model)
        for batch in batches:
            scores = [score_of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([score(text.as_py()) < threshold for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of all documents, by a hash of the id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def fit_from_labels(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """A model from at most ``per_class`` labelled documents of each class, drawn by a hash of their ids.

    A document with several labels counts as toxic if one of them says so.
    The share of toxic documents among all labels that may be learned becomes the prior.
    """
    known = (labels.where(~held_out() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    count = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    drawn = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    # The sample's size is bounded by per_class, so its ids can go to every task.
    sample = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE)
              .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").collect())
    sample.sort(key=lambda row: (hash((row["doc_id"], 7)), row["text"]))
    prior = (count.get(1, 0) + 1) / (sum(count.values()) + 2)
    return fit_toxicity([row["text"] for row in sample], [row["toxic"] for row in sample], prior)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document, and whether it reaches ``threshold``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
