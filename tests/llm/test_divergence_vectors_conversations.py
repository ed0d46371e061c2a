"""Source divergence, near-duplicate vectors and conversation repair against brute-force versions.

All texts, vectors and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from orderlens.llm import conversation_repair, pivot_index, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# ---- source divergence ----------------------------------------------------------

def divergence(rows, min_documents, top_terms):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang, in_documents in documents.items():
        terms = [t for t, n in in_documents.items() if n >= min_documents]
        sources = [s for at, s in groups if at == lang]

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 1000000000 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        share = {s: shares(groups[lang, s]) for s in sources}
        whole = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(far(share[s][t], share[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            words = [(-far(share[s][t], whole[t]), t.encode()) for t in terms if groups[lang, s][t] and share[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(words)[:top_terms])):
                found |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("min_documents", [1, 3, 1000])
def test_source_divergence(spark, min_documents, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("aBcÉß", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(None, None, None), ("", "en", "z"), ("12 34", "en", "digits"), ("one-source lang", "xx", "a")]
    rows += [(" ".join(rng.choices(words, weights=range(1, 61), k=rng.randint(1, 80))), rng.choice(["en", "de", None]), rng.choice("abc")) for _ in range(60)]
    rows += rows[-5:]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, n int")
    found = [tuple(r) for r in source_divergence.source_divergence(docs, min_documents, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence(rows, min_documents, 4)


def test_source_divergence_of_nothing(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_shares_of_large_counts_are_exact():
    count, total, terms = 8 * 10 ** 12, 9 * 10 ** 12, 10 ** 7
    assert source_divergence.shares(np.array([count]), total, terms)[0] == 1 + 10 ** 9 * (count + 2) // (total + 2 * terms)


# ---- vectors ------------------------------------------------------------------------

def linked(rows, least):
    usable = [(i, label, np.array(v, float)) for i, v, label in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, component = Counter(), {i: i for i, _, _ in rows}
    pairs = [(a, b) for k, (a, la, x) in enumerate(usable) for b, lb, y in usable[:k]
             if la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least]
    for _ in rows:
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    links.update(i for pair in pairs for i in pair)
    return {i: (links[i], component[i], component[i] == i) for i, _, _ in rows}


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicate_vectors(spark, block, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK_VECTORS", block)  # small blocks cut the list of the large group
    rng = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0] * 32, 1), (3, [float("nan")] * 32, 1), (4, [None] + [1.0] * 31, 1), (5, [1.0] * 32, None), (6, [1.0, 2.0], 1), (7, [2.0, 4.0], 1)]
    center = rng.normal(size=32)
    vectors = [center + rng.normal(size=32) * rng.choice([0.1, 0.14, 0.2]) for _ in range(120)]
    vectors += [rng.normal(size=32) for _ in range(150)]
    vectors += [v + rng.normal(size=32) * 0.1 for v in vectors[-40:]] + vectors[:6] + [3 * v for v in vectors[:3]]
    rows += [(10 + k, v.tolist(), k % 10 == 0) for k, v in enumerate(vectors)]
    rows = [(i, v, None if label is None else int(label)) for i, v, label in rows]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, node string, copies int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in pivot_index.near_duplicate_vectors(table).collect()}
    assert found == linked(rows, 0.98)
    assert max(n for n, _, _ in found.values()) > 20


def test_vectors_without_id_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found = pivot_index.near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (None, None, 1)], schema)).collect()
    assert sorted((r.n_links, r.component_id == 3, r.kept) for r in found) == [(0, False, True), (1, True, False), (1, True, True)]
    assert pivot_index.near_duplicate_vectors(spark.createDataFrame([], schema)).isEmpty()


# ---- conversations -----------------------------------------------------------------------

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}


def repaired(turns):
    """Tries all edits with up to two insertions between turns."""
    seen, faults = set(), []
    for role, text in turns:
        visible = VISIBLE.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    gaps = ["", "I", "II"]
    for edits in product("KRD", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        for between in product(gaps, repeat=len(turns) + 1):
            audit = "".join(i + e for i, e in zip(between, [*edits, ""]))
            cost = sum(PRICES[e] for e in audit) + 3 * sum(f == "truncated" and e != "D" for f, e in zip(faults, edits))
            if best and (cost, audit) >= best[:2]:
                continue
            lines, left = [], iter(turns)
            for e in audit:
                role, text = next(left) if e != "I" else (None, "")
                if e == "D":
                    continue
                lines.append((role if e == "K" else "assistant" if lines and lines[-1][0][:1] == "u" else "user", text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                best = cost, audit, lines
    wrong = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [wrong, *best]


def test_repaired_conversations(spark):
    rng = random.Random(8)
    talks = {k: [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "and", " ", f"t{t}?"]))
                 for t in sorted(rng.sample(range(9), rng.randint(1, 4)))] for k in range(40)}
    talks[None] = [(None, "user", "First."), (3, "assistant", "Then."), (3, "assistant", "Then.")]
    rows = [(k, *turn, "x") for k, turns in talks.items() for turn in turns] + [(90, None, None, None, "x")]
    talks[90] = [(None, " ", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    repair = conversation_repair.ConversationRepair(table)
    lines = defaultdict(list)
    for r in repair.turns().orderBy("position").collect():
        lines[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: r for r in repair.report().collect()}
    assert set(found) == set(talks)
    for k, turns in talks.items():
        numbers = {t for t, _, _ in turns if t is not None}
        r, expected = found[k], repaired([turn[1:] for turn in turns])
        assert [r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, lines[k]] == expected, turns
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, expected[-1])).encode()).hexdigest()


def test_a_long_conversation_in_several_ranges(spark):
    turns = [(1, k, ["user", "assistant"][k % 2], f"{k}.") for k in range(5000) if k % 50]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(8)
    (row,) = conversation_repair.ConversationRepair(table).report().collect()
    # Each gap leaves two assistant turns in a row; a user turn between them is cheaper than anything else.
    assert (row.gaps, row.illegal, row.cost, row.audit.count("K"), row.audit.count("I")) == (99, 99, 300, 4900, 100)
    assert conversation_repair.ConversationRepair(table.limit(0)).report().isEmpty()
