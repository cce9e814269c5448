"""Document quality, learned from pairs of a better and a worse document.

A document's strength is a weighted sum of simple measures of its whole text. The
chance that one of two documents is the better one is the logistic function of
their difference in strength (a Bradley-Terry model), so the weights minimise
the logistic loss over differences of measures. The strength below which a
document counts as poor is a quantile of the training documents' strengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.store import saved, table
from hosiery.llm.words import find_words, run_hashes, separator_table, text_slices

#: Labelled documents that a model is fitted to at most, drawn by a hash of their id.
TRAINING_ROWS = 40_000
PAIRS_PER_ROW = 8
#: What a document at the quantile scores; lower ones are rejected.
ACCEPTED = 0.7

_LINES = separator_table((0x0A, 0x0A), (0x0D, 0x0D))
_BYTE_KINDS = [
    separator_table((ord("A"), ord("Z"))),
    separator_table((ord("0"), ord("9"))),
    separator_table((ord("."), ord(".")), (ord(","), ord(",")), (ord(";"), ord(";")), (ord(":"), ord(":")), (ord("?"), ord("?"))),
    separator_table((ord("!"), ord("!"))),
    separator_table((ord("#"), ord("&")), (ord("*"), ord("+")), (ord("<"), ord(">")), (ord("@"), ord("@")), (ord("^"), ord("_")), (ord("~"), ord("~"))),
    separator_table((ord("{"), ord("}")), (ord("["), ord("]")), (ord("/"), ord("/"))),
    separator_table((0x80, 0xFF)),
    _LINES,
    separator_table((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
]
MEASURES = 2 * len(_BYTE_KINDS) + 9


def _distinct_shares(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text's items, the share that is not a repeat; 1 for a text without any."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(first) - 1) / np.maximum(1, np.diff(first)) + (np.diff(first) == 0)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` numbers for each text; an empty text has zeros in
    all that depend on its length."""
    words, lines = find_words(data, offsets), find_words(data, offsets, _LINES)
    size, count = np.diff(offsets), words.counts()
    kinds = []
    for kind in _BYTE_KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        kinds.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, size))
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    mean = (lengths[words.first[1:]] - lengths[words.first[:-1]]) / np.maximum(1, count)
    squares = np.concatenate([[0], np.cumsum((words.ends - words.starts) ** 2)])
    spread = np.sqrt(np.maximum(0, (squares[words.first[1:]] - squares[words.first[:-1]]) / np.maximum(1, count) - mean**2))
    triples = run_hashes(words.hashes, 3)
    return np.column_stack([
        *kinds, *(np.sqrt(k) for k in kinds), np.log1p(count), np.log1p(mean), np.log1p(spread),
        _distinct_shares(words.hashes, words.first), _distinct_shares(lines.hashes, lines.first),
        _distinct_shares(triples, np.minimum(words.first, len(triples))),
        count > 0, count < 20, np.log1p(lines.counts()),
    ]).astype(np.float32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column("text")):
            flat = measures(data, offsets).ravel()
            ends = np.arange(0, len(flat) + 1, MEASURES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, high - low), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["id", "measures"])


@dataclass
class QualityModel:
    """Weights on standardised measures, and the strength that scores ``ACCEPTED``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(rows) - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED)), -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit to measured documents and their labels. Without both a good and a bad
    one there is nothing to compare, and every document scores ``ACCEPTED``."""
    centre = rows.mean(axis=0) if len(rows) else np.zeros(MEASURES)
    scale = np.maximum(rows.std(axis=0), 1e-3) if len(rows) else np.ones(MEASURES)
    if not good.any() or good.all():
        return QualityModel(centre, scale, np.zeros(MEASURES), 0.0)
    random = np.random.default_rng(0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    pairs = PAIRS_PER_ROW * max(len(better), len(worse))
    x = np.clip((rows - centre) / scale, -8, 8)
    x = (x[better[random.integers(len(better), size=pairs)]] - x[worse[random.integers(len(worse), size=pairs)]]).astype(np.float64)
    weights = np.zeros(MEASURES)
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
        slope = x.T @ lost / pairs - 1e-3 * weights
        curve = (x * (lost * (1 - lost))[:, None]).T @ x / pairs + 1e-3 * np.eye(MEASURES)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    model = QualityModel(centre, scale, weights, 0.0)
    # The quantile with the fewest misplaced documents; between two documents, the middle.
    strengths = model.strengths(rows)
    order = np.argsort(strengths, kind="stable")
    ranked, is_good = strengths[order], good[order]
    wrong = np.concatenate([[0], np.cumsum(is_good)]) + np.concatenate([np.cumsum(~is_good[::-1])[::-1], [0]])
    cut = int(np.argmin(wrong))
    model.threshold = float((ranked[max(cut - 1, 0)] + ranked[min(cut, len(ranked) - 1)]) / 2)
    return model


def _score(model):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("measures").flatten().to_numpy().reshape(-1, MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.value.scores(rows), pa.float64())], ["id", "score"])
    return of


def rank_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by what ``labels`` (the id and ``quality``, 0 or 1) say
    of some.

    Returns one row per input row: the id and ``score`` from 0 to 1, ``ACCEPTED``
    or more for documents to keep. A score depends on the text alone, so equal
    texts score alike; null and empty texts are scored too. Labels that are null or
    name no document are ignored, as are other columns. With labels of one kind
    only, or none, every document scores ``ACCEPTED``.
    """
    spark = documents.sparkSession
    measured = saved(documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
                     .mapInArrow(_measure, f"id {documents.schema[id_column].dataType.simpleString()}, measures array<float>"))
    known = labels.select(F.col(id_column).alias("id"), "quality").where("quality is not null")
    sample = (measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "quality").limit(TRAINING_ROWS)).toPandas()
    rows = np.array(sample["measures"].tolist(), dtype=np.float64).reshape(-1, MEASURES)
    model = spark.sparkContext.broadcast(fit(rows, sample["quality"].to_numpy() == 1))
    return measured.mapInArrow(_score(model), measured.select("id").withColumn("score", F.lit(0.0)).schema).withColumnRenamed("id", id_column)


def held_out() -> Column:
    """Whether a document is kept from training, for judging the model on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with a quarter of the labels
    held out from training."""
    scores = rank_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
