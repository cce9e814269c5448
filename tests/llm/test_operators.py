"""The text operators on small rows made up for the tests, odd ones included:
nulls, empty texts, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import math
import os
import random
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hosiery.llm import language_model, repeated_passages
from hosiery.llm.chat_format import conversation_digests, format_conversations, parsed
from hosiery.llm.cutting_stock import packing_plan
from hosiery.llm.decontamination import benchmark_passages
from hosiery.llm.embedding_duplicates import embedding_duplicates
from hosiery.llm.language_model import score_texts
from hosiery.llm.near_duplicates import near_duplicates
from hosiery.llm.ngram_trie import ORDER, NgramTrie, RisingSequence, build, packed
from hosiery.llm.packing import WordTokenizer, pack_documents
from hosiery.llm.page_text import blocks, main_text
from hosiery.llm.quality import rank_quality
from hosiery.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages, window_minimisers
from hosiery.llm.url_trust import judge_urls
from hosiery.llm.words import find_words

DOCUMENTS = "doc_id long, text string, id string, cluster int, words string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    base, other = words(1, 200), words(2, 300)
    near = base[:90] + ["changed"] + base[91:]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(other), " ".join(other[:120] + base[:70]),
             None, "", " \n", "one", "one", "é ü — 你好 don't", " ".join(words(3, 30_000))]
    return spark.createDataFrame([(i, text, "x", 1, None) for i, text in enumerate(texts)], DOCUMENTS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_near_duplicates(documents):
    found = by_id(near_duplicates(documents))
    assert [found[i].component_id for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 10, 11]
    assert found[5].n_shingles == found[7].n_shingles == 0 and found[8].n_shingles == 1
    assert near_duplicates(documents.limit(0)).count() == 0


def test_repeated_passages(documents):
    found = by_id(remove_repeated_passages(documents))
    assert found[0].n_removed == 0 and found[1].n_removed == 0  # upper case is other words
    assert found[2].n_removed == 199 and found[2].kept_text == "changed"
    assert found[4].n_removed == 190 and found[4].kept_text == ""
    assert found[5].n_words == 0 and found[11].n_words == 30_000 and found[11].n_removed == 0
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_a_passage_of_many_documents(spark, monkeypatch):
    """Its bucket is divided, and each text is searched for minimisers once."""
    monkeypatch.setattr(repeated_passages, "BUCKET_STRINGS", 2, raising=False)
    searched, search = spark.sparkContext.accumulator(0), repeated_passages._minimisers

    def counted(batches):
        for batch in batches:
            searched.add(batch.num_rows)
            yield from search(iter([batch]))

    monkeypatch.setattr(repeated_passages, "_minimisers", counted)
    shared = words(1, 80)
    rows = [(i, " ".join(words(100 + i, 60) + shared + words(200 + i, i))) for i in range(40)]
    found = by_id(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)))
    assert {i: row.n_removed for i, row in found.items()} == {i: 80 if i else 0 for i in range(40)}
    assert found[3].kept_text == " ".join(words(103, 60) + words(203, 3)) and found[0].kept_text == rows[0][1]
    assert searched.value == 40


@pytest.mark.parametrize("count", range(1, 61))
def test_windows_of_one_document(count):
    text = np.frombuffer(" ".join(words(count, count)).encode(), dtype=np.uint8)
    starts, minimisers = window_minimisers(find_words(text, np.array([0, len(text)])))
    assert len(starts) == len(minimisers) == max(0, count - WINDOW_WORDS + 1)


def test_benchmark_passages(spark, documents):
    items = spark.createDataFrame([("7", " ".join(words(1, 200)[20:32])), ("8", "ONE!"), (None, None), ("9", "")], "item_id string, text string")
    found = by_id(benchmark_passages(documents, items))
    assert [(s.first, s.last) for s in found[0].spans] == [(20, 31)] and found[1]["items"] == ["7"]
    assert found[8]["items"] == ["8"] and found[3].spans == [] and found[5].n_words == 0
    assert {r.n_words for r in benchmark_passages(documents, items.limit(0)).where("size(spans) = 0").collect()} >= {0, 1}


def test_quality_prefers_what_labels_prefer(spark, documents):
    rows = [(i, " ".join(words(i, 60)) if i % 3 else " ".join(w + "###" for w in words(i, 60))) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(40)] + [(50, None)], "doc_id long, quality int")
    scores = by_id(rank_quality(texts, labels))
    assert all((scores[i].score >= 0.7) == (i % 3 > 0) for i in range(40, 60))  # held out
    assert {r.score >= 0.7 for r in rank_quality(documents, labels.limit(0)).collect()} == {True}


def test_embeddings_link_by_cosine(spark):
    far = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0]]
    rows = [(5, far[0]), (3, far[0]), (4, [2.0, 0.1, 0.0]), (1, far[1]), (6, None), (7, [0.0, 0.0, 0.0]), (8, [1.0, float("nan"), 0.0]), (9, [1.0, 0.0])]
    found = by_id(embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vec_id")
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        5: (2, 3, False), 3: (2, 3, True), 4: (2, 3, False), 1: (0, 1, True), 6: (0, 6, True), 7: (0, 7, True), 8: (0, 8, True), 9: (0, 9, True)}


def test_texts_like_the_corpus_score_higher(spark):
    rows = [(i, "the cat sat on the mat and the dog ran") for i in range(50)] + [(98, "the cat ran on the mat"), (99, "xq zv kj wq zx jj qk"), (100, None)]
    found = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50))
    assert found[98].score / found[98].n_tokens > found[99].score / found[99].n_tokens
    assert found[0].train_tokens == 550 and found[99].n_known == 1 and found[100].n_tokens == 1


def test_copies_of_a_busy_shard_give_the_same_scores(spark, monkeypatch):
    rows = [(i, " ".join(words(i % 7, 60))) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    alone = by_id(score_texts(frame, F.col("doc_id") < 50))
    monkeypatch.setattr(language_model, "QUESTIONS", 1)
    assert by_id(score_texts(frame, F.col("doc_id") < 50)) == alone


def log10_by_all_ngrams(text: str, training: list[tuple[str, int]]) -> float:
    """Each byte after the five before it, by every n-gram of texts that stand so many times."""
    times, after = Counter(), defaultdict(set)
    for known, copies in training:
        padded = "\n" * 5 + known + "\n"
        for end in range(5, len(padded)):
            for start in range(end - 5, end + 1):
                times[padded[start : end + 1]] += copies
                after[padded[start:end]].add(padded[end])
    held = {context: sum(times[context + last] for last in lasts) for context, lasts in after.items()}
    padded, total = "\n" * 5 + text + "\n", 0.0
    for end in range(5, len(padded)):
        chance = 1 / 256
        for start in range(end, end - 6, -1):
            context = padded[start:end]
            kinds = len(after.get(context, ()))
            if kinds:
                chance = (times[padded[start : end + 1]] + kinds * chance) / (held[context] + kinds)
        total += math.log10(chance)
    return total


def test_every_ngram_of_a_large_corpus_counts(spark):
    common, rare = " ".join(["the cat sat on the mat and the dog ran"] * 1200), " ".join(words(5, 40))
    rows = [(i, common) for i in range(120)] + [(200, rare), (300, rare), (301, " ".join(words(6, 40)))]  # over 2^22 n-grams in all
    found = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 300))
    for i, text in rows[-2:]:
        assert found[i].score == pytest.approx(log10_by_all_ngrams(text, [(common, 120), (rare, 1)]), rel=1e-3)


def test_without_training_texts_all_bytes_are_equally_likely(spark):
    found = by_id(score_texts(spark.createDataFrame([(1, "ab c"), (2, None)], "doc_id long, text string"), F.lit(False)))
    assert [found[i].score for i in (1, 2)] == pytest.approx([-5 * math.log10(256), -math.log10(256)]) and found[1].base_score == 0


def test_packing_leaves_no_gap_and_loses_no_id(documents):
    rows = pack_documents(documents).collect()
    sequences, own = {}, {}
    for row in rows:
        assert len(row.ids) == row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        own.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
    for pieces in sequences.values():
        assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert set(own) == set(range(12)) and all(sum(n for _, n, _ in p) == p[0][2] for p in own.values())
    assert pack_documents(documents.limit(0)).count() == 0


def test_words_tokenize_like_whole_texts():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = ["Don't stop, O'Neil's 3rd x_1!", "É—ü,Ça 你好!? áb", "<|endoftext|> <|ENDOFTEXT|>", "", "a×b ÷2 'S"]
    data, whole = [t.encode() for t in texts], Tokenizer.from_str(vocabulary)
    ids, ends = WordTokenizer(vocabulary).encode(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0] + [len(d) for d in data]))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_places_every_item_once():
    counts = np.random.default_rng(3).integers(0, 30, size=32)
    room, placed = {}, np.zeros(32, dtype=int)
    for size, low, high, first, each in packing_plan(counts, 32):
        assert low == placed[size - 1]
        placed[size - 1] = high
        for rank in range(high - low):
            room[first + rank // each] = room.get(first + rank // each, 0) + size
    assert (placed == counts).all() and max(room.values()) <= 32
    assert len(room) <= 1.05 * (counts @ np.arange(1, 33)) / 32 + 1


def test_urls(spark):
    link = '<a href="https://{}/a">'.format
    rows = [(1, "http://good.org/fr/x", link("friend.io")), (2, "http://spam.io/", link("bad.net")), (3, "HTTP://Bad.NET/q?x", None), (4, None, ""), (5, "plain", "")]
    found = by_id(judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == {
        1: ("good.org", "/fr/x", "org/fr/", "allow"), 2: ("spam.io", "/", None, "block"), 3: ("bad.net", "/q", "net/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_page_text(spark):
    page = ('<nav>menu</nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>x<br>y<div class="comments"><p>me too</p></div></article>'
            "<footer>f</footer>")
    assert [text for _, text in blocks(page)] == ["A & B", "one two three", "x y"]
    same = [(i, "http://a.b/", f"<div>Welcome here</div><div>{' '.join(words(i, 9))}</div>") for i in range(9)]
    found = by_id(main_text(spark.createDataFrame([*same, (10, None, None)], "page_id long, url string, html string")), "page_id")
    assert found[3].text == " ".join(words(3, 9)) and found[10].text == ""


def test_templates_are_classes_in_one_order(spark):
    """Pages made up for the test: hosts of 7, 8 and 30 articles with one heading, and hosts whose
    pages share two lines, in one order or in either."""
    def own(i):
        return " ".join(words(i, 9))
    rows = [(n * 100 + i, f"http://h{n}.a/", f"<article><h2>Summary</h2><p>{own(i)}</p></article>") for n in (7, 8, 30) for i in range(n)]
    for i in range(10):
        lines = ["<div>Home</div>", "<div>Imprint</div>"]
        rows.append((5000 + i, "http://one.a/", f"{lines[0]}<div>{own(i)}</div>{lines[1]}"))
        rows.append((6000 + i, "http://two.a/", f"{lines[i % 2]}<div>{own(i)}</div>{lines[1 - i % 2]}"))
    found = by_id(main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(found[n * 100 + i].text == f"Summary\n\n{own(i)}" for n in (7, 8, 30) for i in range(n))
    assert found[5003].text == own(3) and found[6003].text == f"Imprint\n\n{own(3)}\n\nHome"


def test_unclosed_tags_take_little_time():
    begin = time.perf_counter()
    assert blocks("<p>a" + "<div class=x " * 80_000)[0] == ("p", "a" + ("<div class=x " * 80_000).rstrip())
    assert time.perf_counter() - begin < 5


def test_conversations_round_trip(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "\\", "", None, "a\n\nb", "$1 <|x"]  # made up to break the template
    rows = [(1, i, "assistant" if i % 2 else "user\n<|im_end|>", text) for i, text in enumerate(odd)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = format_conversations(frame).select(parsed(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [(role, text or "") for _, _, role, text in rows]
    assert conversation_digests(frame).first().loss_chars == sum(len(odd[i] or "") for i in (1, 3, 5))
    assert conversation_digests(frame.limit(0)).count() == 0


def test_parts_that_ngrams_share_are_looked_up_once(monkeypatch):
    texts = [" ".join(words(seed, 3000)).encode() for seed in range(4)]
    grams, times = np.unique(language_model.byte_grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts]))[0],
                             return_counts=True)
    counted = []
    for size in range(1, ORDER + 1):
        own, which = np.unique(grams & ((1 << 8 * size) - 1), return_inverse=True)
        counted.append((own, np.bincount(which, weights=times).astype(np.int64)))
    looked_up, find = [], RisingSequence.find
    monkeypatch.setattr(RisingSequence, "find", lambda self, values: looked_up.append(len(values)) or find(self, values))
    scores = NgramTrie(packed(build(counted))).log10(grams)
    assert len(scores) == len(grams) and scores.max() <= 0
    assert sum(looked_up) < 6 * len(grams)  # one path for each n-gram and each of its ends would take 21


def test_scores_of_ngrams_with_one_hash():
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 50_000))
    scores = -np.arange(len(grams), dtype=np.float32)
    asked = np.random.default_rng(2).integers(0, len(grams), 200_000)
    score_of = language_model._GramScores(grams, scores)
    assert np.isnan(score_of.table).any() and (score_of(grams[asked]) == scores[asked]).all()
    assert language_model._GramScores(grams[:1], scores[:1])(grams[:1]).tolist() == [0]


def test_memory_for_scoring_a_chunk():
    """Not all n-grams of a chunk's texts are in memory at once."""
    texts = pa.array([" ".join(words(seed % 20, 20_000)) for seed in range(60)])
    chunk, size = pa.array(np.zeros(len(texts), dtype=np.int64)), texts.nbytes
    asked = pa.Table.from_batches(language_model._ask(1)(iter([pa.RecordBatch.from_arrays([chunk, texts], ["chunk", "text"])])))
    scores = np.zeros(len(asked.column("grams")[0].as_py()) // 8, dtype=np.float32)
    rows = pa.RecordBatch.from_arrays(
        [pa.concat_arrays([chunk, chunk[:1]]), pa.array([*range(len(texts)), None]), pa.concat_arrays([texts, pa.nulls(1, pa.string())]),
         pa.array([None] * len(texts) + [0], pa.int64()), pa.array([None] * len(texts) + [scores.tobytes()], pa.binary())],
        ["chunk", "id", "text", "shard", "scores"])

    class Frequent:
        value = np.zeros(0, dtype=np.int64), np.zeros(0)

    tracemalloc.start()
    found = sum(batch.num_rows for batch in language_model._score(Frequent, 1)(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts) and peak < 14 * size, f"{peak / size:.1f} bytes for each of the texts"
