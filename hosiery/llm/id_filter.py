"""A Bloom filter over ids, so that a join moves few rows that it would drop.

The filter grows with the number of ids and lets about one in a hundred others pass. It
is held to ``MOST_BITS``, so that it can be sent to every executor; beyond some 100 million ids it
lets more pass. The join that follows decides in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hosiery.llm.words import mix

BITS_PER_ID = 10
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 30
_SEEDS = mix(np.arange(11, 14, dtype=np.uint64))


def _places(ids: np.ndarray, bits: int) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)[:, None] ^ _SEEDS) % np.uint64(bits)).astype(np.int64)


def _words(bits: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(batch.column("id").to_numpy(), bits))
            words, first = np.unique(places >> 6, return_index=True)
            masks = np.bitwise_or.reduceat(np.uint64(1) << (places & 63).astype(np.uint64), first) if len(first) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(masks.view(np.int64))], ["word", "mask"])
    return of


def filter_bits(ids: int) -> int:
    """Size of a filter for so many ids, a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_ID * ids).bit_length()))


def id_filter(ids: DataFrame) -> np.ndarray:
    """Filter bits for the non-null ``id`` column of ``ids``, which is read twice."""
    bits = filter_bits(ids.count())
    words = ids.select("id").mapInArrow(_words(bits), "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    found = np.zeros(bits // 64, dtype=np.int64)
    found[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    return found


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False only for ids that the filter was not made for."""
    places = _places(ids, len(bits) * 64)
    return ((bits[places >> 6] >> (places & 63)) & 1).all(axis=1)


def rows_in(bits: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """``maybe_in`` for the ``id`` of each row; false where it is null."""
    ids = batch.column("id")
    return maybe_in(bits, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)


def only_in(rows: DataFrame, bits: Broadcast) -> DataFrame:
    """The rows whose ``id`` may be in the filter."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rows_in(bits.value, batch)))

    return rows.mapInArrow(of, rows.schema)
