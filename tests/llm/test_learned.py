from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, secrets, toxicity
from ledgerline.llm.common import held_out
from tests.llm.rows import ODD_TEXTS, documents, prose

RNG = random.Random(6)


def test_languages_are_told_on_held_out_texts(spark):
    langs = [RNG.choice(["xx", "yy"]) for _ in range(300)]
    docs = documents(spark, [prose(RNG, RNG.randint(5, 80), x) for x in langs], langs)
    model = language.train(docs)
    found = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out()).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) >= 0.95
    odd = documents(spark, ODD_TEXTS, first_id=1000)
    got = language.identify(odd, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in got] == [True, True, True, False, True, False, False, False]
    kept = language.known_languages(docs.unionByName(odd))
    assert kept.columns == docs.columns and kept.where("doc_id < 1000").count() == 300
    assert language.identify(docs.limit(0), model).count() == 0


def test_a_model_without_rows_knows_no_language(spark):
    docs = documents(spark, ["some text"], [None])
    assert [tuple(r) for r in language.identify(docs, language.train(docs)).collect()] == [(1, "und", 0.0)]


def test_toxic_texts_score_higher(spark):
    # The insults are made up, as are all other words; each is a known stem with a changing end.
    texts, toxic = [], []
    for _ in range(600):
        words = prose(RNG, RNG.randint(20, 120)).split()
        toxic.append(int(RNG.random() < 0.3))
        for _ in range(3 * toxic[-1]):
            words.insert(RNG.randrange(len(words)), RNG.choice(["vrokt", "zwempf"]) + RNG.choice(["a", "en", "ish", "ulo", ""]))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k + 1, t) for k, t in enumerate(toxic)] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rows = toxicity.score(docs, model).join(labels, "doc_id").where(held_out()).collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert np.mean([[b > g for g in good] for b in bad]) >= 0.97
    assert np.mean([b >= 0.5 for b in bad]) >= 0.9 and np.mean([g < 0.5 for g in good]) >= 0.97
    odd = toxicity.score(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] < 0.5 for r in odd)
    none = toxicity.train(docs.limit(0), labels)
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_the_word_before_does_not_change_how_a_word_is_read():
    read = lambda text: toxicity.sequences(toxicity.letters(text))[-len("vroktish ") :].tolist()
    assert read("vroktish") == read("some vroktish") == read("a longer text, vroktish!")
    assert toxicity.sequences(b"").size == 0


def test_known_secrets_and_learned_formats(spark):
    # Made-up credentials: a key format that no pattern knows, given away by its name in some texts.
    key = lambda: "zk9_" + "".join(RNG.choices("0123456789", k=6)) + "".join(RNG.choices("ABCDEFGH", k=12))
    bare, access = key(), "AKIA" + "Z7" * 8
    texts = [f"api_key: {key()} and more" for _ in range(200)] + [f"left {bare} here", f"PassWord='abcdef' {access}x {'0f' * 12}", "token=abc", "token=" + "Ab3" * 100_000]
    docs = documents(spark, texts + ODD_TEXTS)
    got = {r["doc_id"]: [(f["kind"], texts[r["doc_id"] - 1][f["start"] : f["end"]]) for f in r["found"]] for r in secrets.find_secrets(docs).collect()}
    assert len(got) == len(texts) + len(ODD_TEXTS)
    assert got[201] == [("learned", bare)]
    assert got[202] == [("assign", "PassWord='abcdef"), ("access", access), ("hex", "0f" * 12)]
    assert got[203] == []
    assert [k for k, _ in got[204]] == ["assign"]
    assert secrets.find_secrets(docs.select("doc_id", F.lit(None).cast("string").alias("text")).limit(0)).count() == 0


def test_learned_keys_are_found_in_assignments_and_paths_but_not_among_words():
    # Made-up keys of twenty letters and digits without a common start.
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789", k=20))
    words = prose(rng, 2000).split()
    formats = secrets.Formats({"assign": [key() for _ in range(800)]}, [w for w in words if len(w) >= secrets.SHORTEST])
    learned = lambda text: [text[f["start"] : f["end"]] for f in formats.chosen([dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in secrets.scan(text)]) if f["kind"] == "learned"]
    fresh = [k for k in (key() for _ in range(200)) if any(map(str.isdigit, k))]
    for form in ("left {} here", "MY_KEY={}", "see /v1/{}/items now"):
        assert np.mean([learned(form.format(k)) == [k] for k in fresh]) >= 0.9, form
    assert not [w for w in words if learned(f"{w}12 {w}-2024 2024/{w}")]
    assert learned("x" * 100_000 + "/1" * 100_000) == []


def test_known_secrets_equal_plain_matches():
    rng = random.Random(10)
    pieces = ["token=", "Secret: '", "api-key=", "API_KEY", "=", ":", " ", "AKIA", "Z7" * 8, "0f" * 12, "0f" * 11, "abcdef", "é", "/", '"', "abc"]
    for _ in range(2000):
        text = "".join(rng.choices(pieces, k=12))
        want = []
        for kind, pattern, group, least in secrets.PATTERNS:
            want += [(m.start(), kind, m.end()) for m in re.finditer(pattern.pattern, text, pattern.flags) if len(m[group]) >= least]
        order = [kind for kind, *_ in secrets.PATTERNS]
        got = [(start, kind, end) for kind, start, end, _ in secrets.scan(text) if kind in order]
        assert got == sorted(want, key=lambda w: (w[0], order.index(w[1])))


def test_rare_sequences_do_not_dilute_those_in_their_slot(spark):
    counts = [(0x2061, 90, 10), (0x2062, 20, 60), *((0x2063 + k, 1, 1) for k in range(20))]
    table = lambda slot: toxicity.likelihood_ratios(spark.createDataFrame([(c, slot(k), t, o) for k, (c, t, o) in enumerate(counts)], "code long, slot long, toxic long, ordinary long"))
    alone, together = table(lambda k: k), table(lambda k: 7)
    assert alone[0] > 0.5 and alone[1] < -0.5 and not alone[2:].any()
    assert abs(together[7] - (100 * alone[0] + 80 * alone[1]) / 180) < 1e-5


def test_ratios_equal_a_plain_kneser_ney_model(spark):
    rng = random.Random(21)
    rows = [(k, " ".join(rng.choices(["kalo", "kami", "rent", "relo", "sham", "shalom"] if toxic else ["kalo", "mira", "rent", "remi", "shade"], k=40)), toxic) for k, toxic in enumerate([0, 1] * 20)]
    rows += [(98, None, 1), (99, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    got = toxicity.likelihood_ratios(toxicity.sequence_counts(labelled))

    counts = tuple(Counter() for _ in range(2))
    for label in (0, 1):
        data = " " + "".join(f" {text or ''} " for _, text, toxic in rows if toxic == label)  # a blank stands before the first text too
        for k in range(1, len(data)):
            counts[label][data[max(data.rfind(" ", 0, k), k - 6) : k + 1]] += 1
    pooled, discount = counts[0] + counts[1], toxicity.DISCOUNT
    endings = Counter(s[-6:] for s in pooled)  # how many sequences complete each ending

    def chance(label, sequence):
        siblings = [s for s in pooled if s[:-1] == sequence[:-1]]
        left = sum(min(pooled[s], discount) for s in siblings) / sum(pooled[s] for s in siblings)
        shared = endings[sequence[-6:]] / sum(n for e, n in endings.items() if e[:-1] == sequence[-6:][:-1])
        over = {s: max(counts[label][s] - discount, 0) for s in siblings}
        own = over[sequence] / sum(over.values()) if sum(over.values()) else shared
        return (1 - left) * own + left * shared

    for sequence in pooled:
        code = np.array([int.from_bytes(sequence.encode(), "big")], np.uint64)
        want = np.log(chance(1, sequence) / chance(0, sequence))
        assert got[toxicity.slots(code)[0]] == pytest.approx(want, abs=1e-5), sequence


def test_only_labelled_documents_move(spark):
    docs = documents(spark, [f"text {k}" for k in range(500)]).unionByName(documents(spark, ["again"], first_id=7))
    known = spark.createDataFrame([(7, 1), (400, 0), (9999, 1)], "doc_id long, toxic int")
    got = toxicity.labelled_texts(docs, known)
    assert sorted(map(tuple, got.collect())) == [(7, "again", 1), (7, "text 6", 1), (400, "text 399", 0)]
    assert toxicity.labelled_texts(docs, known.limit(0)).count() == 0
