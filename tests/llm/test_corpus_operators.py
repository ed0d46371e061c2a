"""Corpus operators against brute-force versions, on small rows that include odd ones.

All texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from orderlens.llm import (
    benchmark_overlap,
    context_mixing,
    language_id,
    line_chunks,
    near_duplicates,
    page_text,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mixture,
)
from orderlens.llm.text_buffers import texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, bucket string, n_words string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    passage = rng.choices(words, k=70)
    found = [None, "", " \n\t ", "One", " ".join(passage), " ".join(passage), "  ".join(passage[:60]) + "\n"]
    for k in range(24):
        own = rng.choices(words, k=rng.randint(3, 300))
        found.append(" ".join(own[:50] + (passage[k:] if k % 3 == 0 else []) + own[50:]))
    found.append(" ".join(rng.choices(words, k=4000)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operators use themselves.
    rows = [(k, x, "en", ["a", "b", None][k % 3], "x", "y") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages(docs, texts):
    first = {}
    split = [WORD.findall(x or "") for x in texts]
    for doc, words in enumerate(split):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), doc)
    expected = {}
    for doc, words in enumerate(split):
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < doc:
                gone.update(range(k, k + 50))
        expected[doc] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    for chunk_words in (100, 1_000_000):
        found = repeated_passages.remove_repeated_passages(docs, chunk_words=chunk_words).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected


def test_text_scores(docs, texts):
    model = context_mixing.train(docs.where("doc_id % 4 <> 1"))
    split = [[w.lower() if w.isascii() else w for w in WORD.findall(x or "")] + ["\n"] for x in texts]
    counts = Counter(w for doc, words in enumerate(split) if doc % 4 != 1 for w in words)
    total = sum(counts.values())
    found = {r.doc_id: r for r in context_mixing.score(docs, model).collect()}
    assert len(found) == len(texts)
    for doc, words in enumerate(split):
        row = found[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert row.score < 0
    # The mixing weights and the refinement table were fitted to every bit of every token.
    sizes, mixer = model.mixer.code[1], model.mixer
    bits = sum(n * int(sizes[[*w.encode(), context_mixing.STOP]].sum()) for w, n in counts.items())
    assert math.isclose(mixer.seen.sum() - 20 * len(mixer.seen), bits, rel_tol=1e-6)


def test_common_beginnings_are_coded_once():
    rng = random.Random(7)
    long = "".join(rng.choices("abé", k=400))
    words = sorted({(rng.randrange(3), "".join(rng.choices("abé", k=rng.randint(1, 7)))) for _ in range(500)} | {(1, long), (1, long + "a")}, key=lambda x: (x[0], x[1].encode()))
    times = np.array([rng.randint(1, 9) for _ in words])
    code = context_mixing.prefix_code(np.bincount(np.frombuffer("".join(w for _, w in words).encode(), np.uint8), minlength=256))

    def spelled(rows):
        return texts_of(pa.array([words[k][1] for k in rows])), np.array([words[k][0] for k in rows])

    letters = Counter()
    for (group, word), n in zip(words, times, strict=True):
        coded = word.encode() + b" "
        for k in range(len(coded)):
            # Far from its start, a word is coded on its own.
            letters[group, coded[:k + 1], word if k > context_mixing.LAST_SHARED else None] += n
    spelling = context_mixing.Spelling(*spelled(range(len(words))), code)
    assert len(spelling.data) == len(letters)
    assert sorted(spelling.times(times)) == sorted(letters.values())

    # Neither what is learned nor a score depends on which words stand together.
    counts = [np.random.default_rng(size).integers(0, 200, 2 << size).astype(np.float32) for _, _, size in context_mixing.CONTEXTS]
    mixer = context_mixing.Mixer(code)
    mixer.keep(counts)
    left_out = [mixer._left_out(table) for table in counts]
    together = mixer.sums(left_out, *spelled(range(len(words))), times)
    scores = mixer.log10_probability(*spelled(range(len(words))))
    alone = sum(mixer.sums(left_out, *spelled([k]), times[[k]]) for k in range(len(words)))
    assert np.allclose(together, alone, rtol=1e-6, atol=1e-6)
    assert np.allclose(scores, [mixer.log10_probability(*spelled([k]))[0] for k in range(len(words))], rtol=1e-9)


def linked_documents(texts, percent):
    """(set size, least document reachable, kept) of each text, from all pairs."""
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(x) for x in texts]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    label = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {k: (len(x), label[k], label[k] == k) for k, x in enumerate(sets)}


def test_near_duplicates(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == linked_documents(texts, 80)


@pytest.mark.parametrize("block", [512, 20])
def test_a_large_group_around_the_threshold(spark, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(6)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(120):  # each changed word changes five shingles, so about half of the texts are too far from all others
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 5)):
            words[at] = f"x{rng.randint(0, 10 ** 6)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table, 85).collect()}
    expected = linked_documents(texts, 85)
    assert found == expected and 10 < sum(kept for _, _, kept in expected.values()) < 110


def test_benchmark_overlap(spark, docs, texts):
    passage = WORD.findall(texts[4])
    items = spark.createDataFrame(
        [("i1", " ".join(passage[5:20])), ("i2", "never seen anywhere"), ("i3", None), ("i4", "ONE")], "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, items).collect()}
    assert found[4].item_ids == ["i1"] and found[4].n_hit == 15 and found[3].item_ids == ["i4"]
    assert not found[0].contaminated and not found[1].contaminated
    kept = benchmark_overlap.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.where("doc_id in (3, 4, 5, 6)").count() == 0


def test_repeated_lines(spark):
    block = "\n".join(f"shared line {k}" for k in range(40))
    rows = [(1, f"first\n{block}\nend"), (2, f"other\nmore\n{block}\nlast"), (3, None), (4, ""), (5, "alone")]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].text for k in (1, 3, 4, 5)] == [rows[0][1], None, "", "alone"]
    assert found[2].n_removed > 20 and found[2].text.startswith("other") and found[2].text.endswith("last")


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(3)
    passages = [[f"passage {n} line {k}" for k in range(n)] for n in (2, 3, 4, 5, 6)]
    split = [[f"own {doc} {k}" for k in range(rng.randint(0, 5))] for doc in range(60)]
    for doc, lines in enumerate(split):
        at = rng.randint(0, len(lines))
        lines[at:at] = passages[doc % 5]
    split += [["again"] * 5, ["\t", "", "\t", ""], ["passage 6 line 3", "alone"]]
    first, expected = {}, {}
    for doc, lines in enumerate(split):
        gone = set()
        for k in range(len(lines) - 1):
            before = first.setdefault((lines[k], lines[k + 1]), (doc, k))
            if (before[0] < doc or before[1] + 2 <= k) and (lines[k] + lines[k + 1]).strip():
                gone |= {k, k + 1}
        expected[doc] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert all(expected[doc][1] == doc % 5 + 2 for doc in range(5, 60))
    docs = spark.createDataFrame([(doc, "\n".join(lines)) for doc, lines in enumerate(split)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_chunks.remove_repeated_chunks(docs.repartition(3)).collect()}
    assert found == expected


def test_rows_without_an_id_take_no_group_with_them(spark):
    shared = "one two three four five six\nseven eight nine"
    rows = [(None, shared), (7, shared), (8, shared), (None, "only here and nowhere\nelse at all"), (None, "only here and nowhere\nelse at all"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.component_id, r.kept) for r in found if r.doc_id in (7, 8)) == [(7, False), (7, True)]
    assert all(r.doc_id is not None and r.kept is not None for r in found)
    assert sorted(r.kept for r in found if r.doc_id not in (7, 8)) == [False, True, True, True]
    left = line_chunks.remove_repeated_chunks(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, "")] * 2 + [(0, rows[3][1])] * 2 + [(7, shared), (8, "")]


def test_documents_without_an_id_pass_the_stages(spark, scratch):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    without = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    without.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.where("doc_id is null").count() == 0
    assert mixed.where("doc_id >= 1L << 62").count() > 0


def test_secrets():
    automaton = secret_scan.keyword_automaton()
    text = 'é password = "hunter22" token: abc AKIA' + "Q" * 16 + " " + "0af" * 8
    assert secret_scan.find_secrets(text, automaton) == [(2, 22, "assign"), (35, 55, "access"), (56, 80, "hex")]


def test_quality_counts(spark, docs, texts):
    for row in quality_rules.quality(docs).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_mixture_comes_near_its_targets(docs):
    rows = source_mixture.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 50
    assert sorted(rows) == sorted(source_mixture.mix_sources(docs).collect())


def test_mixture_takes_an_even_part_of_all_lengths():
    lengths = np.random.default_rng(1).permutation(np.arange(1, 3001))
    for counts in (np.ones(3000, np.int64), lengths % 3 + 1):
        for part in (0.1, 0.5, 0.9):
            words = lengths * counts
            budget = int(words.sum() * part)
            taken = source_mixture.fit_counts(lengths, counts, budget)
            assert (taken >= 0).all() and (taken <= counts).all() and (taken * lengths).sum() == budget
            for some in (lengths <= 1000, lengths > 2700):
                assert abs((taken * lengths)[some].sum() / words[some].sum() - part) < 0.03


def test_held_out_language(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = language_id.is_held_out(4, 2)
    found = language_id.identify(docs, language_id.learn_filter(docs.where(~held_out)), held_out)
    judged = found.where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_page_text():
    page = "<html><body><nav>Home</nav><article><h1>Title</h1><p>One &amp;\n two</p></article><footer>End</footer></body></html>"
    assert page_text.main_text(page, None) == "Title\nOne & two"
    assert page_text.main_text("", None) == ""


def test_page_text_without_an_article_element(spark):
    # Made-up pages of two layouts on one host, with more elements than a usual page.
    def page(k):
        links = "".join(f"<div>Topic {n}</div>" for n in range(70))
        own = f"<h1>Title {k}</h1><p>Dominant text {k} {'long ' * 50}</p><p>Written for all</p><ul><li>Item {k}</li><li>Other {k}</li></ul>"
        if k % 2:
            return f"<html><body>{links}<div class=text>{own}</div><div>All rights reserved</div></body></html>"
        return f"<html><body><section><div>Front</div>{own}</section><div>Imprint</div></body></html>"

    rows = [(k, f"http://one.example/{k}", page(k)) for k in range(12)] + [(12, None, page(2)), (13, "http://two.example/", page(2))]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(12):
        assert found[k].split("\n") == [f"Title {k}", f"Dominant text {k} {'long ' * 50}".strip(), f"Item {k}", f"Other {k}"]
    assert found[12] == found[13] and found[12].startswith("Front\nTitle 2\n") and found[12].endswith("Other 2\nImprint")


def test_page_template_of_long_pages_in_many_layouts(spark):
    # Made-up pages: six layouts on one host, each with long constant texts behind many short ones.
    def page(k):
        rows = "".join(f"<div>{n}</div>" for n in range(80)) + "".join(f"<div>Terms {k % 6} {n} {'legal ' * 40}</div>" for n in range(5))
        return f"<html><body><div class=kind{k % 6}>{rows}<p>Story {k}</p></div></body></html>"

    pages = spark.createDataFrame([(k, "http://one.example/", page(k)) for k in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()} == {k: f"Story {k}" for k in range(30)}


def test_empty_tables(docs):
    none = docs.where("false")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert source_mixture.mix_sources(none).count() == 0
    assert line_chunks.remove_repeated_chunks(none).count() == 0
    assert context_mixing.score(none, context_mixing.train(none)).count() == 0
