"""Benchmark passages inside documents, by multi-pattern search over words.

Every benchmark item gives its windows of consecutive words as patterns. A
search stands at the last word of a possible occurrence and looks up the last
two words there: a table says how far the next occurrence that they allow is
away, so most positions are skipped unseen. Where the distance is 0, the hash of
the whole window selects the patterns to test, and comparing the words
themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.store import table
from hosiery.llm.words import NOT_ALPHANUMERIC, Words, find_words, mix, run_hashes, text_slices

WINDOW_WORDS = 10
#: Benchmark text sent to the executors at once. A larger benchmark is searched
#: for in several passes.
PASS_BYTES = 32 << 20
_SEGMENT = 1024


class PassageSearch:
    """Patterns of one length in words, each naming the items that hold it."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set], length: int, codes: np.ndarray):
        """``codes``: the hashes of each pattern's words, one row a pattern."""
        self.length, self.patterns = length, patterns
        self.block = min(2, length)
        places = length - self.block + 1
        self.mask = np.uint64((1 << max(12, min(26, int(np.log2(16 * len(codes) * places)) + 1))) - 1)
        self.shift = np.full(int(self.mask) + 1, places, dtype=np.int32)
        for last in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slots(codes, last), length - 1 - last)
        self.suffixes = np.unique(run_hashes_by_row(codes))

    def _slots(self, codes: np.ndarray, last: int) -> np.ndarray:
        before = codes[:, last - 1] if self.block == 2 else np.uint64(0)
        return (mix(before + mix(codes[:, last])) & self.mask).astype(np.int64)

    def occurrences(self, words: Words) -> Iterator[tuple[int, set]]:
        """First word and items of every occurrence."""
        counts = words.counts()
        ends = counts - self.length + 1  # possible last words of each text
        pieces = np.maximum(0, -(-ends // _SEGMENT))
        text = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = words.first[:-1][text] + self.length - 1 + piece * _SEGMENT
        stop = np.minimum(at + _SEGMENT, words.first[1:][text])
        hits = []
        while len(at):
            before = words.hashes[at - 1] if self.block == 2 else np.uint64(0)
            move = self.shift[(mix(before + mix(words.hashes[at])) & self.mask).astype(np.int64)]
            hits.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        found = np.concatenate(hits) - self.length + 1 if hits else np.zeros(0, dtype=np.int64)
        if len(found):
            whole = run_hashes_by_row(words.hashes[found[:, None] + np.arange(self.length)])
            near = np.minimum(np.searchsorted(self.suffixes, whole), len(self.suffixes) - 1)
            found = found[self.suffixes[near] == whole]
        for start in found.tolist():
            items = self.patterns.get(tuple(words.word(i) for i in range(start, start + self.length)))
            if items is not None:
                yield start, items


def run_hashes_by_row(codes: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(len(codes), dtype=np.uint64)
    for i in range(codes.shape[1]):
        out = mix(out + codes[:, i])
    return out


def passage_searches(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[PassageSearch]:
    """Searches for all windows of the items, one for each window length. An item
    of fewer words is one window; an item without words has none."""
    patterns: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(dict)
    codes: dict[int, list[np.ndarray]] = defaultdict(list)
    row = 0
    for _, _, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
        words = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            length = min(window, last - first)
            for start in range(first, last - length + 1) if length else ():
                key = tuple(words.word(i) for i in range(start, start + length))
                if key not in patterns[length]:
                    patterns[length][key] = set()
                    codes[length].append(words.hashes[start : start + length])
                if items[row][0] is not None:
                    patterns[length][key].add(items[row][0])
            row += 1
    return [PassageSearch(patterns[n], n, np.stack(codes[n])) for n in sorted(patterns)]


def _search(searches):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for low, high, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
                hit = np.zeros(len(words.starts) + 1, dtype=np.int64)
                items: dict[int, set] = defaultdict(set)
                for search in searches.value:
                    for start, held in search.occurrences(words):
                        hit[start] += 1
                        hit[start + search.length] -= 1
                        items[int(np.searchsorted(words.first, start, side="right")) - 1] |= held
                inside = np.concatenate([[0], np.cumsum(hit)[:-1] > 0, [0]]).astype(np.int8)
                spans = [[] for _ in range(high - low)]
                for text in items:
                    first, last = words.first[text], words.first[text + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside[first + 1 : last + 1], [0]])))
                    spans[text] = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(low, high - low), pa.array(words.counts(), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array([sorted(items.get(i, ())) for i in range(high - low)], pa.list_(pa.string())),
                ], ["id", "n_words", "spans", "items"])
    return of


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where windows of benchmark items occur in documents.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z. ``benchmark`` has ``item_id`` and ``text``. Returns one row per document
    row: the id, ``n_words``, ``spans`` (first and last word, from 0, of every
    stretch inside occurrences) and ``items`` (ids as sorted text, each once).
    Other columns are not read.

    Null, empty and wordless texts have no words and no spans; such items have no
    windows. An item without an id marks words but is not listed. Items that share
    an id count as one item.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // PASS_BYTES
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if passes > 1:  # a pass sees its own items only, so rows need a name to meet again
        source = source.withColumn("id", F.struct("id", F.xxhash64("text").alias("content")))
    found = None
    id_type = source.schema["id"].dataType.simpleString()
    shape = f"id {id_type}, n_words long, spans array<struct<first: long, last: long>>, items array<string>"
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        searches = spark.sparkContext.broadcast(passage_searches([(r.item, r.text) for r in rows], window))
        one = source.mapInArrow(_search(searches), shape)
        found = one if found is None else found.unionAll(one)
    if passes > 1:
        found = (found.groupBy("id").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count("*") / passes).cast("int").alias("rows"))
            .withColumn("spans", _merged("spans"))
            .select("id.id", "n_words", "spans", "items", F.explode(F.expr("sequence(1, rows)"))).drop("col"))
    return found.withColumnRenamed("id", id_column)


def _merged(spans: str):
    """Spans in order, those that touch or overlap as one."""
    return F.expr(f"""aggregate(array_sort({spans}), cast(array() as array<struct<first: bigint, last: bigint>>),
        (done, s) -> if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
            concat(slice(done, 1, size(done) - 1),
                   array(named_struct('first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, s.last)))),
            concat(done, array(s))))""")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark: words inside passages of
    ten words, and a digest of the items that they come from."""
    found = benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
