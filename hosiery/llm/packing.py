"""Packing tokenized documents into training sequences with little padding.

A document longer than a sequence is cut into whole sequences and a rest. The
counts of pieces by length decide, in a linear program, which lengths share a
sequence and how often; pieces then find their sequence by their rank among
pieces of their length, so no task ever sees all pieces. Pieces that fill a sequence
are one from the start.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hosiery.llm.cutting_stock import packing_plan
from hosiery.llm.store import saved, table
from hosiery.llm.words import find_words, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Lengths are planned in steps of this many tokens.
GRAIN = 8
_KNOWN_WORDS = 1_000_000

_LETTER, _DIGIT, _MARK = 1, 2, 3
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = _MARK
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it is printable Latin-1, else the next one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def piece_cuts(data: np.ndarray) -> np.ndarray:
    """Places between letters, digits and ASCII marks, where the vocabulary's
    pattern always splits. Apostrophes, ``<|>`` and characters whose kind a byte
    does not tell are left to the tokenizer."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    here, before = kinds[1:], kinds[:-1]
    return 1 + np.flatnonzero((here > 0) & (before > 0) & ((here != before) | (here == _DIGIT)))


class WordTokenizer:
    """Token ids of many texts; every distinct word is tokenized once."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, dtype=np.uint32), np.zeros((1 << 16) + 1, dtype=np.int64)

    def _tokenize(self, word: str) -> list[int]:
        low = word.lower()
        if _LETTERS.fullmatch(low):
            return [t.id for t in self.tokenizer.model.tokenize("".join(self.letters[b] for b in low.encode()))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, names: list[int], words: list[str]) -> None:
        at = len(self.known)
        tokens = [self._tokenize(word) for word in words]
        ends = self.ends[at] + np.cumsum([len(t) for t in tokens])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) <= at + len(words):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.ends[at] : ends[-1]] = [i for t in tokens for i in t]
        self.ends[at + 1 : at + 1 + len(words)] = ends
        self.known.update(zip(names, range(at, at + len(words))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one row, and where each text's begin."""
        plain = b"<|" not in data.tobytes()  # special tokens are written in lower case only
        words = find_words(data, offsets, lower=plain, cuts=piece_cuts(data))
        names, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(names) > _KNOWN_WORDS:
            self.forget()
        listed = names.tolist()
        new = [i for i, name in enumerate(listed) if name not in self.known]
        if new:
            self._learn([listed[i] for i in new], [words.word(i).decode(errors="replace") for i in at[new].tolist()])
        slots = np.fromiter(map(self.known.__getitem__, listed), dtype=np.int64, count=len(listed))[which]
        begins, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[words.first]


def _cut(vocabulary, with_ids: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                ids, ends = tokenizer.encode(data, offsets)
                rows, pieces = [], []
                for row, (first, last) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    own = np.append(ids[first:last], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), SEQUENCE_TOKENS):
                        piece = own[start : start + SEQUENCE_TOKENS]
                        rows.append((low + row, start, len(piece), zlib.crc32(piece), len(own)))
                        pieces.append(piece)
                at = np.array(rows, dtype=np.int64).reshape(-1, 5)
                columns = [batch.column("id").take(pa.array(at[:, 0])), *(pa.array(at[:, i]) for i in range(1, 5))]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(at[:, 2])]).astype(np.int32)),
                        pa.array(np.concatenate(pieces).astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return of


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``SEQUENCE_TOKENS``.

    ``tokenizer_file`` is a word-level byte-pair vocabulary, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names; only the driver
    reads it. Each document's ids are followed by ``END_ID``.

    Returns one row per piece: the id, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, unless
    ``with_ids`` is false, ``ids``. Pieces of a sequence leave no gap. Null and
    empty texts are one piece with the end id alone. Rows that share an id, or have
    none, are packed row by row. Other columns are not read.
    """
    spark = documents.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    id_type = documents.schema[id_column].dataType.simpleString()
    shape = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    pieces = saved(documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
                   .mapInArrow(_cut(vocabulary, with_ids), shape).withColumn("piece", F.monotonically_increasing_id()))
    full = F.col("length") == SEQUENCE_TOKENS
    # The high bits of a piece's number are those of the task that cut it, so ranks are
    # counted within tasks and go on from one task to the next.
    others = pieces.where(~full).select("piece", "length", F.ceil(F.col("length") / GRAIN).cast("int").alias("size"), F.shiftright("piece", 33).alias("task"))
    groups = others.groupBy("size", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(SEQUENCE_TOKENS // GRAIN, dtype=np.int64)
    for row in groups.groupBy("size").agg(F.sum("n").alias("n")).collect():  # at most one row per size
        counts[row["size"] - 1] = row["n"]
    rows = packing_plan(counts, len(counts))
    plan = spark.createDataFrame(rows, "size int, low long, high long, bin long, each long")
    before = groups.select("size", "task", (F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")).alias("before"))
    ranked = (others.withColumn("rank", F.row_number().over(Window.partitionBy("size", "task").orderBy("piece")) - 1)
              .join(before, ["size", "task"]).withColumn("rank", F.col("rank") + F.col("before")))
    # The plan has a few rows for each of a fixed number of sizes, whatever the input.
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= low and rank < high").withColumn(
        "sequence_id", F.expr("bin + (rank - low) div each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece")
    placed = placed.select("piece", "sequence_id", (F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))
    # Places are found on narrow rows; ids move once, and those of a whole sequence never.
    planned = 1 + max((first + (high - low - 1) // each for _, low, high, first, each in rows), default=-1)
    alone = pieces.where(full).withColumns({"sequence_id": F.col("piece") + planned, "offset": F.lit(0).cast("long")})
    return pieces.where(~full).join(placed, "piece").unionByName(alone).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), with_ids=False)
