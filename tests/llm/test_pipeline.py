"""The pipeline on small tables made up for the tests, with repeated rows and rows
without an id."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count)]


def write_tables(spark, folder: str, documents: list[tuple], benchmark: str = "not in any text") -> None:
    rows = [(i, text, "en", "web", len(text)) for i, text in documents]
    for name, table, shape in [
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(1, 1, 0)], "doc_id long, quality int, toxic int"),
        ("benchmark", [("a", benchmark)], "item_id string, text string"),
    ]:
        spark.createDataFrame(table, shape).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_rows_with_one_id_or_none(spark, scratch_dir):
    first, leaked = words(1, 200), " ".join(words(2, 80))
    sharing = [" ".join(first[:60] + words(seed, 150)) for seed in (11, 12, 13)]
    clean = [" ".join(words(seed, 90)) for seed in (21, 22)]
    write_tables(spark, scratch_dir, [(None, clean[0]), (None, clean[1]), (None, leaked), *[(2, text) for text in sharing],
                                      *[(1, " ".join(first))] * 3], leaked)
    left = {}
    docs = corpus_pipeline.table(spark, scratch_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch_dir))
        left[name] = Counter(row.doc_id for row in docs.collect())
    assert left == {"quality": {1: 3, 2: 3, None: 3}, "near_duplicates": {1: 1, 2: 3, None: 3},
                    "repeated_passages": {1: 1, 2: 3, None: 3}, "decontamination": {1: 1, 2: 3, None: 2}}
    assert {row.text for row in docs.collect()} == {" ".join(first), *clean, *(" ".join(text.split()[60:]) for text in sharing)}
    packed = corpus_pipeline.run(spark, scratch_dir).where("start = 0").collect()
    assert Counter(row.doc_id for row in packed) == {1: 1, 2: 3, None: 2}


def test_copies_with_a_similarity_over_080_go(spark):
    text = words(1, 200)
    near = [f"changed{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(text)]  # 176 of 216 shingles in common
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(near)), (3, " ".join(words(2, 200)))], "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {1, 3}
