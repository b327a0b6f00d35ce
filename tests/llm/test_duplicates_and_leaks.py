from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from ledgerline.llm import decontaminate
from ledgerline.llm.decontaminate import Q, PassageIndex, decontaminated, edit_budget, find_passages, normalised
from ledgerline.llm.simhash import close_links, near_duplicates, text_fingerprint
from tests.llm.rows import ODD_TEXTS, documents, prose


def groups_of(marks: list[int], bits: int) -> dict[int, int]:
    """Component of each position by comparing all pairs."""
    parent = list(range(len(marks)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(marks)):
        for j in range(i):
            if ((marks[i] ^ marks[j]) & (1 << 64) - 1).bit_count() <= bits:
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in range(len(marks))}


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    marks = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for mark in list(marks)[:40]:  # chains of close marks around some of them, the top bits of both halves included
        for _ in range(6):
            for bit in rng.sample([0, 5, 31, 32, 40, 62, 63], rng.randint(1, 3)):
                mark ^= 1 << bit
            marks.add(mark)
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    links = close_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()
    place = {m: k for k, m in enumerate(signed)}
    got = defaultdict(set)
    for r in links:
        a, b = (got.get(place[x]) or {place[x]} for x in (r["src"], r["dst"]))
        for x in (both := a | b):
            got[x] = both
    want = groups_of(signed, 3)
    assert all(min(got.get(k, {k})) == want[k] for k in range(len(signed)))


def test_near_duplicates_of_texts(spark):
    rng = random.Random(8)
    text = prose(rng, 400)
    texts = [*ODD_TEXTS, text, text.upper(), text + " end", prose(rng, 400)]
    got = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    want = groups_of([text_fingerprint(t, 3) for t in texts], 3)
    assert [r["component_id"] for r in got] == [want[k] + 1 for k in range(len(texts))]
    assert got[0]["fingerprint"] == "0" * 16 and got[1]["component_id"] == 1
    assert got[8]["component_id"] == got[9]["component_id"]
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_passages_with_edits_are_found(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, rng.randint(12, 40))) for k in range(12)] + [(99, None), (98, "short")]
    texts, want = [], set()
    for k, item in items[:12]:
        changed = bytearray(normalised(item))
        for _ in range(edit_budget(len(changed), 0.06)):
            changed[rng.randrange(len(changed))] = rng.choice(b"abcdefgh")
        texts += [f"{prose(rng, 50)}\n{changed.decode('utf-8', 'ignore')} {prose(rng, 30)}", item.upper().replace(" ", " - "), prose(rng, 80)]
        want |= {(3 * k + 1, k), (3 * k + 2, k)}
    docs = documents(spark, texts + ODD_TEXTS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (8_000_000, 600):  # in one scan and in several
        got = find_passages(docs, benchmark, block_chars=block_chars).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == want
    clean = decontaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.select("doc_id").collect()} == set(range(1, len(texts + ODD_TEXTS) + 1)) - {d for d, _ in want}
    assert find_passages(docs, benchmark.limit(0)).count() == 0


def test_bound_holds_wherever_edits_fall():
    rng = np.random.default_rng(3)
    item = prose(random.Random(5), 30)
    index = PassageIndex.build([(7, item)], 0.06)
    clean = normalised(item)
    for _ in range(50):
        text = bytearray(clean)
        for place in rng.integers(0, len(clean) - Q, edit_budget(len(clean), 0.06)):
            text[place : place + 1] = [b"", b"z", text[place : place + 1] + b"z"][rng.integers(3)]
        assert [x[:2] for x in index.search([b"before it " + bytes(text) + b" after it"])] == [(0, 7)]


def test_matches_counted_in_portions_give_the_same(monkeypatch):
    rng = random.Random(9)
    phrase = prose(rng, 14)
    index = PassageIndex.build([(k, f"{phrase} {prose(rng, 6)}") for k in range(24)], 0.06)
    texts = [b" ".join([normalised(phrase)] * 300 + [index.texts[k], b"between"] + [index.texts[k + 1]]) for k in (3, 20)]
    whole = sorted(index.search(texts))
    assert {(d, i) for d, i, _ in whole} >= {(0, 3), (0, 4), (1, 20), (1, 21)}
    monkeypatch.setattr(decontaminate, "PORTION", 3_000)
    assert sorted(index.search(texts)) == whole
