"""Scoring texts by a language model learned from a corpus.

The model reads a text as its words with one space between them and an end, and
gives each byte a probability after the few before it. It keeps every n-gram of the
corpus, in shards: a context's last ``SHARED`` bytes name its shard, and each shard is a
trie of its own, so there are more of them as the corpus grows. Texts are scored in chunks,
whose distinct n-grams travel to their shards and return with their scores. For comparison, a base score takes each word by its own frequency,
over all words of the corpus: frequent words, by the same kind of bound, are known to every task,
and all others are joined to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.groups import runs_of_rows
from hosiery.llm.ngram_trie import ORDER, NgramTrie, build, packed
from hosiery.llm.store import saved, table
from hosiery.llm.words import LOWER, WHITE_SPACE, find_words, text_slices

#: N-grams of up to this length are in every shard; the alphabet bounds their number.
SHARED = 3
SHARD_GRAMS = 1 << 20
CHUNK_BYTES = 8 << 20
#: Texts taken at once, to find their n-grams and to score them; arrays over these take 50 times as much and more.
ASKED_BYTES, SCORED_BYTES = 1 << 20, 1 << 18
#: A shard whose n-grams occur more often has several copies of its trie, which share the
#: questions. Copies take little room, as each gets eight questions or more for every n-gram it holds.
QUESTIONS = 1 << 23
_CACHED = 1 << 22
FREQUENT_WORDS = 1 << 20
_WORD, _GRAM, _TEXT = 0, 1, 2
#: Lower case, and a space for any white space.
_PLAIN = np.where(WHITE_SPACE, ord(" "), LOWER).astype(np.uint8).tobytes()


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends in each byte of each text, and where each text's begin."""
    whole, before = data.tobytes().translate(_PLAIN), b"\n" * (ORDER - 1)
    texts = [_single_spaced(whole[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    stream = before + b"".join([text + b"\n" + before for text in texts]) + bytes(8 - ORDER)
    first = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)])
    # Eight bytes from each place on, read as one number with the first byte highest.
    eights, grams = np.ndarray(len(stream) - 7, ">u8", stream, strides=(1,)), np.empty(first[-1], dtype=np.uint64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        grams[a:b] = eights[a + i * (ORDER - 1) : b + i * (ORDER - 1)]
    grams >>= np.uint64(8 * (8 - ORDER))
    return grams.view(np.int64), first


def _single_spaced(text: bytes) -> bytes:
    return b" ".join(text.split()) if b"  " in text else text.strip()


def _distinct_grams(texts: pa.Array, held: np.ndarray) -> np.ndarray:
    """Sorted different n-grams of ``texts`` and those ``held``. Only a slice of the texts has all its n-grams in
    memory at once. Sorting whole numbers is several times faster than hashing them."""
    for _, _, data, offsets in text_slices(texts, ASKED_BYTES):
        values = np.concatenate([held, byte_grams(data, offsets)[0]])
        values.sort()
        held = values[np.append(True, values[1:] != values[:-1])[: len(values)]]
    return held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[int, list] = {_WORD: [], _GRAM: []}
        for _, _, data, offsets in text_slices(batch.column("text")):
            parts[_WORD].append(np.unique(find_words(data, offsets, lower=True).hashes.view(np.int64), return_counts=True))
            parts[_GRAM].append(np.unique(byte_grams(data, offsets)[0], return_counts=True))
        yield _counts(_TEXT, np.zeros(1, dtype=np.int64), np.array([batch.num_rows]))
        for kind, found in parts.items():
            keys, which = np.unique(np.concatenate([k for k, _ in found] or [np.zeros(0, np.int64)]), return_inverse=True)
            yield _counts(kind, keys, np.bincount(which, weights=np.concatenate([n for _, n in found] or [[]]), minlength=len(keys)))


def _counts(kind: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys), pa.array(times.astype(np.int64))],
                                      ["kind", "item", "times"])


class _GramScores:
    """Scores of a chunk's distinct n-grams, found by a hash of the n-gram: far faster than by a search
    among sorted ones. Those whose hash another one has are searched for."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.grams, self.scores = grams, scores
        self.shift = np.uint64(64 - max(1, len(grams) * 4 - 1).bit_length())
        places, slots = np.arange(len(grams), dtype=np.int32), self._slots(grams)
        last = np.zeros(1 << 64 - int(self.shift), dtype=np.int32)
        last[slots] = places
        shared = slots[last[slots] != places]
        self.table = scores[last]
        self.table[shared] = np.nan

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        found = self.table[self._slots(grams)].astype(np.float64)
        searched = np.flatnonzero(np.isnan(found))
        found[searched] = self.scores[np.searchsorted(self.grams, grams[searched])]
        return found


class _Scorer:
    """Scores n-grams; each is looked up once, as long as there is room."""

    def __init__(self, trie: NgramTrie):
        self.trie = trie
        self.known, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        own, which = np.unique(grams, return_inverse=True)
        if len(self.known) >= _CACHED:
            self.known, self.scores = self.known[:0], self.scores[:0]
        new = own[~np.isin(own, self.known, assume_unique=True)]
        if len(new):
            known, scores = np.concatenate([self.known, new]), np.concatenate([self.scores, self.trie.log10(new)])
            order = np.argsort(known)
            self.known, self.scores = known[order], scores[order]
        return self.scores[np.searchsorted(self.known, own)][which]


def _shard(grams, shards: int):
    """Shard of each n-gram, for numbers of numpy and columns alike."""
    return (grams % (1 << 8 * (SHARED + 1)) - grams % 256) * 40503 % 1000003 % shards


def _build(short):
    def of(rows: pa.Table) -> pa.Table:
        shard, rows = rows.column("shard")[0], rows.filter(pc.is_valid(rows.column("item")))
        keys, times = rows.column("item").to_numpy(), rows.column("times").to_numpy()
        copies = 1 + int(times.sum()) // max(QUESTIONS, 8 * len(keys))
        levels = list(short.value)
        for size in range(SHARED + 1, ORDER + 1):
            own, which = np.unique(keys & ((1 << 8 * size) - 1), return_inverse=True)
            levels.append((own, np.bincount(which, weights=times, minlength=len(own)).astype(np.int64)))
        return pa.table({"shard": pa.array([shard.as_py()], pa.int64()), "chunk": pa.array([-1], pa.int64()),
                         "grams": pa.array([packed(build(levels))], pa.binary()), "copies": pa.array([copies], pa.int64())})
    return of


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number chunks of consecutive texts."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for low, high, data, _ in text_slices(batch.column("text")):
            if size and size + len(data) > CHUNK_BYTES:
                chunk, size = chunk + 1, 0
            size += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(high - low, chunk)), *batch.slice(low, high - low).columns], ["chunk", "id", "text"])


def _ask(shards: int):
    """Distinct n-grams of each chunk, by shard."""
    def asked(chunk: int, grams: np.ndarray) -> pa.RecordBatch:
        shard = _shard(grams, shards)
        order = np.argsort(shard, kind="stable")
        own, first = np.unique(shard[order], return_index=True)
        parts = [part.tobytes() for part in np.split(grams[order], first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), chunk)), pa.array(parts, pa.binary())], ["shard", "chunk", "grams"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, np.zeros(0, dtype=np.int64)
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            for chunk in np.unique(chunks).tolist():
                if chunk != now and len(held):
                    yield asked(now, held)
                    held = held[:0]
                now = chunk
                held = _distinct_grams(batch.column("text").filter(pa.array(chunks == chunk)), held)
        if len(held):
            yield asked(now, held)
    return of


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of the n-grams asked for, in the order asked. A shard's trie comes before its questions."""
    scorer = None
    for batch in batches:
        for shard, chunk, data in zip(batch.column("shard").to_pylist(), batch.column("chunk").to_pylist(), batch.column("grams")):
            if chunk < 0:
                scorer = _Scorer(NgramTrie(data.as_py()))
                continue
            scores = scorer(np.frombuffer(data.as_buffer(), dtype=np.int64)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([chunk]), pa.array([scores.tobytes()], pa.binary())],
                                             ["shard", "chunk", "scores"])


def _score(frequent, shards: int):
    """Scores of texts. A chunk's rows hold its texts, and the scores of its distinct n-grams
    by shard, in the order in which ``_ask`` put them."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, logs = frequent.value
        for chunk in runs_of_rows(batches, ["chunk"]):
            answers = chunk.filter(pc.is_valid(chunk.column("shard"))).sort_by("shard")
            texts = chunk.filter(pc.is_null(chunk.column("shard")))
            known_grams = _distinct_grams(texts.column("text"), np.zeros(0, dtype=np.int64))
            gram_scores = np.empty(len(known_grams), dtype=np.float32)
            gram_scores[np.argsort(_shard(known_grams, shards), kind="stable")] = np.concatenate(
                [np.frombuffer(part.as_buffer(), np.float32) for part in answers.column("scores")])
            score_of = _GramScores(known_grams, gram_scores)
            for low, high, data, offsets in text_slices(texts.column("text"), SCORED_BYTES):
                grams, first = byte_grams(data, offsets)
                words = find_words(data, offsets, lower=True)
                hashes = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(names, hashes), max(0, len(names) - 1))
                common = names[at] == hashes if len(names) else np.zeros(len(hashes), dtype=bool)
                sums = np.concatenate([[0], np.cumsum(np.where(common, logs[at] if len(names) else 0.0, 0.0))])
                known = np.concatenate([[0], np.cumsum(common)])
                scores = np.add.reduceat(score_of(grams), first[:-1])
                yield pa.RecordBatch.from_arrays([
                    texts.column("id").slice(low, high - low), pa.array(words.counts() + 1, pa.int64()), pa.array(scores),
                    pa.array(sums[words.first[1:]] - sums[words.first[:-1]]), pa.array(known[words.first[1:]] - known[words.first[:-1]], pa.int64()),
                    pa.ListArray.from_arrays(pa.array((words.first - known[words.first]).astype(np.int32)), pa.array(hashes[~common]))],
                    ["id", "n_tokens", "score", "logs", "n_known", "rare"])
    return of


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by a model of those for which ``training`` holds.

    Tokens are words, lower-cased in A-Z, and one end for each text. Returns one row per
    input row: the id, ``n_tokens``, ``n_known`` (tokens that training documents have),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities of the text: by
    word frequencies with one added to each count, and by the model.

    A null text is an empty one, with its end alone. A null ``training`` means no.
    Without training documents every byte is as likely as any other, and the base
    score is 0. Rows may share an id or have none; other columns are not read.
    """
    spark = documents.sparkSession
    text = F.col(text_column).cast("string").alias("text")
    counts = saved(documents.where(training).select(text).mapInArrow(_count, "kind int, item long, times long")
                   .groupBy("kind", "item").agg(F.sum("times").alias("times")))
    sums = {row.kind: row for row in counts.groupBy("kind").agg(F.sum("times").alias("times"), F.count("*").alias("items")).collect()}
    total = lambda kind, what: sums[kind][what] if kind in sums else 0
    texts, tokens = total(_TEXT, "times"), total(_WORD, "times") + total(_TEXT, "times")

    grams, words = (counts.where(F.col("kind") == kind).select("item", "times") for kind in (_GRAM, _WORD))
    short = []
    for size in range(1, SHARED + 1):
        found = grams.groupBy(F.col("item").bitwiseAND((1 << 8 * size) - 1).alias("item")).agg(F.sum("times").alias("times")).orderBy("item").toArrow()
        short.append((found.column("item").to_numpy(), found.column("times").to_numpy()))
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), total(_GRAM, "items") // SHARD_GRAMS)
    # Every shard gets a row, so those without n-grams can answer from the short ones.
    dealt = grams.withColumn("shard", _shard(F.col("item"), shards)).unionByName(
        spark.range(shards).select(F.col("id").alias("shard"), F.lit(None).cast("long").alias("item"), F.lit(0).cast("long").alias("times")))
    tries = saved(dealt.groupBy("shard").applyInArrow(_build(spark.sparkContext.broadcast(short)), "shard long, chunk long, grams binary, copies long"))

    # At most ``FREQUENT_WORDS`` words have this share.
    common = words.where(F.col("times") * FREQUENT_WORDS >= total(_WORD, "times")).orderBy("item").toArrow()
    names, times = common.column("item").to_numpy(), common.column("times").to_numpy()
    frequent = spark.sparkContext.broadcast((names, np.log10(times + 1.0)))

    id_type = documents.schema[id_column].dataType.simpleString()
    texts_by_chunk = saved(documents.select(F.col(id_column).alias("id"), text).mapInArrow(_chunks, f"chunk long, id {id_type}, text string"))
    asked = texts_by_chunk.select("chunk", "text").mapInArrow(_ask(shards), "shard long, chunk long, grams binary")
    # One row for every ``QUESTIONS`` bytes of the corpus at most.
    busy = F.broadcast(tries.where("copies > 1").select("shard", "copies"))
    asked = asked.join(busy, "shard", "left").select("shard", F.pmod(F.xxhash64("chunk"), F.coalesce("copies", F.lit(1))).alias("copy"), "chunk", "grams")
    tries = tries.select("shard", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy"), "chunk", "grams")
    answers = (tries.unionByName(asked).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "chunk")
               .mapInArrow(_answer, "shard long, chunk long, scores binary"))
    together = texts_by_chunk.unionByName(answers, allowMissingColumns=True)
    scored = saved(together.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        _score(frequent, shards), f"id {id_type}, n_tokens long, score double, logs double, n_known long, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("item")).join(words, "item")
            .groupBy("row").agg(F.sum(F.log10(F.col("times") + 1.0)).alias("rare_logs"), F.count("*").alias("rare_known")))
    all_tokens = np.log10(tokens + total(_WORD, "items") + (texts > 0) + 1.0)
    end = np.log10(texts + 1.0)
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(end) - F.col("n_tokens") * float(all_tokens)).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, with a seventh held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(table(spark, data_dir, "documents"), ~held_out).withColumn("held_out", held_out)
