"""Removal of passages that an earlier document already has, word for word.

A window is ``WINDOW_WORDS`` consecutive words. Each window belongs to the bucket
of its minimiser, the smallest hash among its runs of ``SEED_WORDS`` words, so
equal windows always share a bucket, and neighbouring windows mostly do. Such
neighbours travel to their bucket as one packed string of text. There, sorting
the windows by content and document brings equal ones together, smallest
document first.

A minimiser that only one document has cannot hold a repeated window, so strings
travel only for minimisers that at least two documents share, and texts without any
stay where they are. A minimiser that
very many documents share has several buckets, each for a part of the documents;
their windows are also compared by content across the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hosiery.llm.id_filter import id_filter, only_in, rows_in
from hosiery.llm.store import saved, table
from hosiery.llm.words import Words, find_words, mix, run_hashes, text_slices

WINDOW_WORDS = 50
SEED_WORDS = 10
CHUNK_BYTES = 4 << 20
#: Buckets are made for about so many strings at most.
BUCKET_STRINGS = 4096


def window_minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window."""
    starts = words.whole_runs(WINDOW_WORDS)
    if not len(starts):
        return starts, words.hashes[:0]
    low = run_hashes(words.hashes, SEED_WORDS)
    seeds, size = WINDOW_WORDS - SEED_WORDS + 1, 1
    while size * 2 <= seeds:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if seeds > size:
        low = np.minimum(low[: len(low) - seeds + size], low[seeds - size :])
    return starts, low[starts]


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's minimisers, repeats next to each other left out."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for low, _, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            starts, values = window_minimisers(words)
            if len(starts):
                owner = np.searchsorted(words.first, starts, side="right") - 1
                new = np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[low + owner[new]]), pa.array(values[new].view(np.int64))], ["id", "minimiser"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of neighbouring windows, for the minimisers named with each document."""
    for batch in batches:
        ids, wanted = batch.column("id").to_numpy(), batch.column("minimisers")
        for low, high, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            starts, values = window_minimisers(words)
            owner = np.searchsorted(words.first, starts, side="right") - 1
            lists = wanted.slice(low, high - low)
            named = np.repeat(np.arange(high - low), lists.value_lengths().to_numpy())
            pairs = np.unique(mix(named.astype(np.uint64)) ^ lists.flatten().to_numpy().view(np.uint64))
            shared = np.isin(mix(owner.astype(np.uint64)) ^ values, pairs)
            starts, values, owner = starts[shared], values[shared], owner[shared]
            if not len(starts):
                continue
            new = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (starts[1:] != starts[:-1] + 1)]))
            last = np.append(new[1:], len(starts)) - 1
            begin, end = words.starts[starts[new]], words.ends[starts[last] + WINDOW_WORDS - 1]
            whole = data.tobytes()
            packed = [whole[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(values[new].view(np.int64)), pa.array(ids[low + owner[new]]),
                pa.array(starts[new] - words.first[owner[new]], pa.int64()), pa.array(packed, pa.binary())],
                ["minimiser", "id", "first", "packed"])


def _windows(ids: np.ndarray, firsts: np.ndarray, packed: pa.Array):
    """Document, place and a 128-bit name of the content of every window."""
    out = []
    for low, _, data, offsets in text_slices(packed.cast(pa.string(), safe=False)):
        words = find_words(data, offsets)
        starts = words.whole_runs(WINDOW_WORDS)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        out.append((ids[low + owner], firsts[low + owner] + starts - words.first[owner],
                    run_hashes(words.hashes, WINDOW_WORDS)[starts], run_hashes(mix(~words.hashes), WINDOW_WORDS)[starts]))
    return [np.concatenate(column) for column in zip(*out)]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller document of the same bucket has too. Windows of a minimiser
    with several buckets also come out for the smallest document here that has them, with
    their names."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column("bucket")[batch.num_rows - 1].as_py()
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES and held[0].column("bucket")[0].as_py() != last:
            rows = pa.concat_batches(held)
            cut = int(np.searchsorted(rows.column("bucket").to_numpy(), last))
            yield from _judge(rows.slice(0, cut))
            held = [rows.slice(cut)]
            size = held[0].nbytes
    if held:
        yield from _judge(pa.concat_batches(held))


def _judge(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    divided = rows.column("divided").to_numpy(zero_copy_only=False)
    for in_parts in (False, True):
        some = rows.filter(pa.array(divided == in_parts))
        if not some.num_rows:
            continue
        ids, places, name_a, name_b = _windows(some.column("id").to_numpy(), some.column("first").to_numpy(), some.column("packed"))
        order = np.lexsort((ids, name_b, name_a))
        ids, places, name_a, name_b = ids[order], places[order], name_a[order], name_b[order]
        new = np.concatenate([[True], (name_a[1:] != name_a[:-1]) | (name_b[1:] != name_b[:-1])])
        again = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        yield _removals(ids[again], places[again])
        if in_parts:
            yield _removals(ids[~again], places[~again], name_a[~again].view(np.int64), name_b[~again].view(np.int64))


def _removals(ids, places, name_a=None, name_b=None) -> pa.RecordBatch:
    none = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(places), none if name_a is None else pa.array(name_a), none if name_b is None else pa.array(name_b)],
        ["id", "place", "name_a", "name_b"])


def _keep(but_for: Broadcast | None = None):
    """Each text's words without those inside a named window; null for a whole text whose
    row comes along. Leaves out the rows that may be in the filter ``but_for``."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if but_for is not None:
                batch = batch.filter(pa.array(~rows_in(but_for.value, batch)))
            with_rows = "document" in batch.schema.names
            texts, counts, removed = [], [], []
            for text, places in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist()):
                words = (text or b"").split()
                counts.append(len(words))
                if places:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, places, 1)
                    np.add.at(edges, np.array(places) + WINDOW_WORDS, -1)
                    words = [word for word, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                removed.append(counts[-1] - len(words))
                texts.append(None if with_rows and not removed[-1] else b" ".join(words))
            found = {"id": batch.column("id"), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                     "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            if with_rows:
                found["document"] = batch.column("document")
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))
    return of


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_rows: bool = False) -> DataFrame:
    """Take out every word inside a window whose words also start in a document
    with a smaller id.

    Words are what ASCII white space separates; windows are judged on the input.
    Returns one row per input row: the id, ``kept_text`` (remaining words joined
    by one space), ``n_words`` and ``n_removed``. With ``keep_rows``, the input row comes
    along as the struct ``document``, which saves a join, and ``kept_text`` is null where
    nothing was removed; else other columns are not read.

    A null text has no words. Texts shorter than a window stay whole, and so do
    rows without an id. Rows with one id are one document for the comparison, each
    losing the words that repeat in any of them, so ids should be distinct.
    """
    text = F.col("document")[text_column].cast("string").alias("text")
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.struct("*" if keep_rows else text_column).alias("document"))
    named = source.where("id is not null").select("id", text)
    send = documents.sparkSession.sparkContext.broadcast
    held = saved(named.mapInArrow(_minimisers, "id long, minimiser long"))
    shared = saved(held.groupBy("minimiser").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("strings"))
                   .where("least < most").select("minimiser", F.expr(f"strings div {BUCKET_STRINGS} + 1").alias("parts")))
    wanted = saved(held.join(shared.select("minimiser"), "minimiser").groupBy("id").agg(F.collect_set("minimiser").alias("minimisers")))
    packed = only_in(named, send(id_filter(wanted))).join(wanted, "id").select("id", "text", "minimisers").mapInArrow(
        _pack, "minimiser long, id long, first long, packed binary")
    # One row for every ``BUCKET_STRINGS`` strings at most.
    dealt = packed.join(F.broadcast(shared.where("parts > 1")), "minimiser", "left").select(
        F.when(F.col("parts").isNull(), F.col("minimiser")).otherwise(F.xxhash64("minimiser", F.pmod(F.xxhash64("id"), "parts"))).alias("bucket"),
        F.col("parts").isNotNull().alias("divided"), "id", "first", "packed")
    windows = saved(dealt.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_repeats, "id long, place long, name_a long, name_b long"))
    cut = windows.where("name_a is not null")
    least = cut.groupBy("name_a", "name_b").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    places = windows.where("name_a is null").select("id", "place").unionAll(
        cut.join(least, ["name_a", "name_b"]).where("id > least").select("id", "place"))
    places = saved(places.groupBy("id").agg(F.collect_list("place").alias("places")))
    to_cut = send(id_filter(places))
    result = T.StructType.fromDDL("id long, kept_text string, n_words long, n_removed long")
    if keep_rows:
        result.add("document", documents.schema)
    columns = ["id", text, "places", *["document"] * keep_rows]
    judged = only_in(source, to_cut).join(places, "id", "left").select(columns).mapInArrow(_keep(), result).unionAll(
        source.withColumn("places", F.lit(None).cast("array<long>")).select(columns).mapInArrow(_keep(to_cut), result))
    return judged.withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are removed."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
