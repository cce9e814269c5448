"""Grouping of spelling variants: words one letter apart lead to their frequent form.

The words of a group stand as bits in a position index: for each position and letter,
the set of words that have this letter there. Reading a word letter by letter, a few
operations on whole sets keep track of all words that agree so far, that differ in one
letter so far, and that have had one letter more, whose later letters stand one
position further on.

One letter's change leaves the front or the back half of a word as it is, so only
words with a common half meet in a group, and large groups are compared tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hosiery.llm.groups import runs_of_rows
from hosiery.llm.store import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words, of all lengths together, that share a group on average, and the most in a tile.
GROUP_WORDS = 1 << 15
TILE_WORDS = 1 << 14
_STRIP_BITS = 1 << 22
_GROUP = ["size", "half", "part", "tile_a", "tile_b"]


def _lower(word: Column) -> Column:
    """Lower case in A-Z only."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, capitals, capitals.lower()))


def document_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, lower-cased in A-Z, beside its document's id.
    Null texts and texts without letters give no rows."""
    found = documents.select(F.col(id_column).alias("id"), F.explode(
        F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.select(F.col("id").alias(id_column), _lower(F.col("word")).alias("word"))


class PositionIndex:
    """Words of ``size`` or ``size + 1`` letters as one set of bits for each position and letter.

    ``letters`` has a row for each word, with a letter's number in each place and -1
    after the end of the shorter ones.
    """

    def __init__(self, letters: np.ndarray, kinds: int):
        self.letters, self.kinds = letters, kinds
        self.longer = self._bits((letters[:, -1] >= 0)[None, :])

    @staticmethod
    def _bits(members: np.ndarray) -> np.ndarray:
        packed = np.packbits(members, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """For each letter, the words that have it at ``position``."""
        return self._bits(np.arange(self.kinds)[:, None] == self.letters[:, position])

    def near(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``words``, all of the shorter length, and a word of the
        index that has one other letter or one letter more."""
        shape = (len(words), self.longer.shape[1])
        same, other, more = np.full(shape, ~np.uint64(0)), np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        here = self.at(0)
        for position in range(words.shape[1]):
            after = self.at(position + 1)
            agree = here[words[:, position]]
            more |= same
            more &= after[words[:, position]]
            other &= agree
            other |= same & ~agree
            same &= agree
            here = after
        found = (other & ~self.longer) | ((more | same) & self.longer)
        rows, places = np.nonzero(found)
        bits = np.unpackbits(found[rows, places].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        member = places[which] * 64 + bit
        inside = member < len(self.letters)
        return rows[which][inside], member[inside]


def near_pairs(letters: np.ndarray, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``letters`` of the shorter words of ``first`` and the words of ``second`` near them."""
    first = first[letters[first, -1] < 0]
    if not len(first) or not len(second):
        return
    index = PositionIndex(letters[second], int(letters.max()) + 1)
    step = max(1, _STRIP_BITS // len(second))
    for low in range(0, len(first), step):
        rows = first[low : low + step]
        i, j = index.near(letters[rows, :-1])
        yield rows[i], second[j]


def _numbered_letters(words: list[str], size: int) -> np.ndarray:
    codes = np.frombuffer("".join(word.ljust(size + 1, "\0") for word in words).encode("utf-32-le"), dtype=np.uint32)
    kinds, numbers = np.unique(codes, return_inverse=True)
    return numbers.reshape(-1, size + 1) - int(kinds[0] == 0)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in runs_of_rows(batches, _GROUP):
        size, half, _, tile_a, tile_b = (tile.column(name)[0].as_py() for name in _GROUP)
        letters = _numbered_letters(tile.column("word").to_pylist(), size)
        own = tile.column("block").to_numpy() == tile_a
        a, b = np.flatnonzero(own), np.flatnonzero(~own)
        for first, second in [(a, a)] if tile_a == tile_b else [(a, b), (b, a)]:
            for i, j in near_pairs(letters, first, second):
                # Words that share both halves meet in both groups; the front half's counts them.
                front = (letters[i, : size // 2] == letters[j, : size // 2]).all(axis=1)
                i, j = i[front == (half == 0)], j[front == (half == 0)]
                more = letters[j, -1] >= 0  # words of one length find each other from both sides
                at, near = pa.array(np.concatenate([i, j[more]])), pa.array(np.concatenate([j, i[more]]))
                yield pa.RecordBatch.from_arrays([tile.column("word").take(at), tile.column("word").take(near), tile.column("n").take(near)],
                                                 ["word", "near", "near_n"])


def words_one_letter_apart(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of words of which one results from
    the other by one inserted, deleted or replaced letter.

    ``counts`` has distinct non-null words in ``word`` and a number for each in ``n``."""
    sized = counts.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size")).where("size > 0")
    halves = sized.select("word", "n", "size", F.posexplode(F.expr(
        "array(xxhash64(left(word, size div 2)), xxhash64(right(word, size - size div 2)))")).alias("half", "name"))
    parts = max(1, 4 * counts.count() // GROUP_WORDS)
    halves = saved(halves.select("word", "n", "size", "half", F.pmod("name", F.lit(parts)).cast("int").alias("part")))
    large = (halves.groupBy("size", "half", "part").agg(F.ceil(F.count("*") / TILE_WORDS).cast("int").alias("tiles")).where("tiles > 1"))
    tiled = (halves.join(large, ["size", "half", "part"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}))
    return (tiled.select(*_GROUP, "block", "word", "n").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
            .mapInArrow(_near, "word string, near string, near_n long"))


def _ends(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that its ``form``, that form's form and so on lead to.
    Each pass doubles the way covered."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if reached.where("next is not null").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("next")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_times: int = 3, word_column: str = "word") -> DataFrame:
    """Lead every word to the frequent word that it is probably a variant of.

    ``words`` has a row for each occurrence of a word. Returns one row for each distinct
    word of at least ``least_letters`` letters that occurs at least ``least_times``:
    ``word``; ``form``, the most frequent word one letter apart (of equally frequent
    ones the first in code-point order) if it occurs twice as often or more, else null;
    ``root``, the last word reached by following forms, or the word itself; ``n``,
    its occurrences; ``n_near``, how many words are one letter apart; ``form_n``.

    Null words are left out, and other columns are not read. An empty table gives an
    empty result.
    """
    word = F.col(word_column).cast("string")
    counts = saved(words.select(word.alias("word")).where(F.length("word") >= least_letters)
                   .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times))
    best = words_one_letter_apart(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = saved(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return found.join(_ends(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(documents: DataFrame) -> DataFrame:
    """Spelling variants among all words of ``documents``."""
    return spelling_variants(document_words(documents))
