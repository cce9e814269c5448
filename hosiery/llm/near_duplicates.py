"""Near-duplicate documents by their word shingles.

Each document's set of shingles gets a sketch in rounds: every shingle is
hashed to a place and the smallest hash value there wins; only places that
earlier rounds left empty still take part, and from round ``PLACES`` on each
round sends all shingles to one place, so every place fills. Two sketches agree
in a place with the probability of their sets' Jaccard similarity, and the
share of agreeing places concentrates around it.

Bands of places name candidates. Documents that meet in a band, directly or
through others, form a cluster; a cluster's members are compared inside one
task, or tile by tile where it is large, and a link counts only if the full
shingle sets confirm it. Equal sets are one member from the start, so any number
of exact copies costs no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.groups import components, runs_of_rows
from hosiery.llm.id_filter import id_filter, maybe_in
from hosiery.llm.store import saved, table
from hosiery.llm.words import find_words, mix, run_hashes, text_slices

SHINGLE_WORDS = 5
BANDS, BAND_PLACES = 42, 7
PLACES = BANDS * BAND_PLACES
TILE_MEMBERS = 2048
#: Sketches of sets at the threshold agree in this much less of their places
#: with a probability below 1e-10.
SKETCH_SLACK = 0.15

_ROUND = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``PLACES`` values of a non-empty set of 64-bit hashes."""
    out = np.full(PLACES, _EMPTY, dtype=np.uint64)
    done, step = 0, max(1, 4096 // len(shingles))
    while done < 2 * PLACES:
        rounds = np.arange(done, min(done + step, 2 * PLACES))
        values = mix(shingles[None, :] ^ _ROUND[rounds, None])
        places = (values >> np.uint64(32)) % np.uint64(PLACES)
        late = rounds >= PLACES
        places[late] = (rounds[late] - PLACES)[:, None]
        # The round stands before the value, so an earlier round always wins.
        ranked = (rounds.astype(np.uint64)[:, None] << np.uint64(48)) | (mix(values) >> np.uint64(16))
        np.minimum.at(out, places.astype(np.int64).ravel(), ranked.ravel())
        done += len(rounds)
        if (out != _EMPTY).all():
            break
    return out


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, lower-cased in A-Z. A text of
    fewer words has them all as one shingle; one without words has none."""
    for _, _, data, offsets in text_slices(texts):
        found = find_words(data, offsets, lower=True)
        runs = run_hashes(found.hashes, words)
        for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            else:
                yield run_hashes(found.hashes[first:last], last - first)[:1] if last > first else runs[:0]


def _signatures(id_column: str, text_column: str):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for shingles in shingle_sets(batch.column(text_column)):
                sizes.append(len(shingles))
                if len(shingles):
                    names.append(shingles.astype("<u8").sum() ^ np.uint64(len(shingles)))
                    names.append(mix(shingles ^ _ROUND[0]).sum())
                    places = sketch(shingles).reshape(BANDS, BAND_PLACES)
                    band = np.arange(1, BANDS + 1, dtype=np.uint64) * _ROUND[1]
                    for i in range(BAND_PLACES):
                        band = mix(band ^ places[:, i])
                    bands.append(band.view(np.int64))
                else:
                    names += [np.uint64(0), np.uint64(0)]
                    bands.append(np.zeros(0, dtype=np.int64))
            names = np.array(names, dtype=np.uint64).view(np.int64)
            ends = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(names[0::2]), pa.array(names[1::2]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["id", "n_shingles", "set_a", "set_b", "bands"])
    return of


def _pack_sets(wanted):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column("id").to_numpy())))
            packed = [s.tobytes() for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "shingles"])
    return of


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def link_members(ids: np.ndarray, sets: list[np.ndarray], split: int, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect all members joined by any chain of links.

    Compares every member before ``split`` with every one from it on, or all with
    all where ``split`` is 0. Pairs already connected need no further link.
    """
    if len(ids) == 2:
        return [(ids[0], ids[1])] if _similar(sets[0], sets[1], percent) else []
    codes = np.stack([sketch(s) for s in sets]).astype(np.uint16)
    group, links, least = np.arange(len(ids)), [], (percent / 100 - SKETCH_SLACK) * PLACES
    for i in range(split or len(ids)):
        start = split or i + 1
        agree = (codes[start:] == codes[i]).sum(axis=1)
        near = start + np.flatnonzero((agree >= least) & (group[start:] != group[i]))
        for j in near[np.argsort(-agree[near - start], kind="stable")].tolist():
            if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _link_tiles(percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for tile in runs_of_rows(batches, ["cluster", "tile_a", "tile_b"]):
            block = tile.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            ids = tile.column("id").to_numpy()[order]
            packed = tile.column("shingles").to_pylist()
            sets = [np.frombuffer(packed[i], dtype=np.uint64) for i in order.tolist()]
            one = tile.column("tile_a")[0].as_py() == tile.column("tile_b")[0].as_py()
            split = 0 if one else int((block == block.min()).sum())
            if len(ids) > 1 and (one or split < len(ids)):
                found += link_members(ids, sets, split, percent)
            if len(found) > 10000:
                yield _pairs(found)
                found = []
        yield _pairs(found)
    return of


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    flat = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])


def near_duplicates(documents: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    Two documents are linked if their sets' intersection is at least ``percent``
    (80 or more) hundredths of their union. Returns one row per input row:
    the id, ``n_shingles``, ``component_id`` (smallest id reachable by links)
    and ``kept`` (the row's id is its component's). Other columns are not read.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id take part under their copies' ids and are never kept.
    An empty table gives an empty result.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = saved(source.mapInArrow(
        _signatures("id", "text"), "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    distinct = signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands"))
    distinct = saved(distinct)
    meets = distinct.select(F.col("first_id").alias("id"), F.explode("bands").alias("band"))
    shared = meets.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    clusters = components(meets.join(shared.select("band", "least"), "band").where("id != least")
                          .select(F.col("id").alias("a"), F.col("least").alias("b")))
    members = clusters.select(F.col("node").alias("id"), F.col("root").alias("cluster")).unionAll(
        clusters.select(F.col("root").alias("id"), F.col("root").alias("cluster")).distinct())
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / TILE_MEMBERS).cast("int").alias("tiles"))
    members = saved(members.join(sizes, "cluster"))
    wanted = documents.sparkSession.sparkContext.broadcast(id_filter(members))
    sets = source.where("id is not null").mapInArrow(_pack_sets(wanted), "id long, shingles binary")
    tiled = (sets.join(members, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("cluster", F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b"),
                     "block", "id", "shingles"))
    links = (tiled.repartition("cluster", "tile_a", "tile_b").sortWithinPartitions("cluster", "tile_a", "tile_b")
             .mapInArrow(_link_tiles(percent), "a long, b long"))
    roots = components(links)
    return (signed.drop("bands").join(distinct.drop("bands"), ["set_a", "set_b"], "left")
            .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "first_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return near_duplicates(table(spark, data_dir, "documents"))
