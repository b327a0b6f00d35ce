from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.quality import clean_lines
from ledgerline.llm.token_totals import TokenTotals, _encoding, text_tokens, tokenizer_ranks
from tests.llm.rows import ODD_TEXTS, documents, prose

RNG = random.Random(1)


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    line = prose(RNG, 12)
    texts = [*ODD_TEXTS, f"{line}\n{prose(RNG, 5)}\n{line}\n{line}", prose(RNG, 300), "x y " * 40, "a\x0bb\x85c d # | é"]
    got = clean_lines(documents(spark, texts)).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[n] for n in names) for r in got] == [measures(t) for t in texts]


def test_prose_is_kept_and_menus_are_removed(spark):
    text = prose(RNG, 60)
    menu = "\n".join(" | ".join(prose(RNG, 1) for _ in range(9)) for _ in range(20))
    got = clean_lines(documents(spark, [text, f"Home | News | Sport | Mail\n{text}\nAll rights reserved.", menu])).orderBy("doc_id").collect()
    assert [r["kept"] for r in got] == [True, True, False]
    assert got[0]["cleaned"] == got[1]["cleaned"] == text


def test_notices_are_short_lines_that_a_source_repeats(spark):
    rng = random.Random(12)
    notice, copied, heading = prose(rng, 9, "yy"), [prose(rng, 12) for _ in range(5)], "Summary"
    texts = [f"{prose(rng, 40)}\n{heading}\n{prose(rng, 30)}\n {notice}" for _ in range(40)]
    texts += ["\n".join(copied)] * 30  # copies aren't notices
    texts += [f"{prose(rng, 60)} and a privacy policy, and then {prose(rng, 20)}", f"{prose(rng, 40)}\n{notice}"]
    sources = ["a"] * 71 + [None]
    got = clean_lines(documents(spark, texts, sources=sources)).orderBy("doc_id").collect()
    want = [t.rpartition("\n")[0] for t in texts[:40]] + texts[40:]
    assert [r["cleaned"] for r in got] == want and all(r["kept"] for r in got)


def test_base_verdict(spark):
    line = prose(RNG, 10)
    texts = [prose(RNG, 19), prose(RNG, 20), f"{line} {prose(RNG, 46)} {line}", f"{line} {prose(RNG, 47)} {line}", None]
    got = clean_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in got] == [n < 20 or 100 * repeats > 30 * n for n, *_, repeats in map(measures, texts)]


def test_no_rows(spark):
    assert clean_lines(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_ranks()


def changes(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, language string, revision long, deleted boolean")


def by_group(totals):
    return {(r["source"], r["language"]): (r["documents"], r["tokens"]) for r in totals.collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch, tokenizer):
    kept = TokenTotals(spark, scratch)
    assert kept.totals().count() == 0
    first = changes(spark, [(1, "one two three", "a", "xx", 0, False), (2, "one", "a", None, 0, False), (3, None, "b", "xx", 0, False), (3, None, "b", "xx", 0, False)])
    assert kept.commit("first", first, tokenizer)
    assert by_group(kept.totals()) == {("a", "xx"): (1, 3), ("a", None): (1, 1), ("b", "xx"): (1, 0)}
    assert not kept.commit("first", first, tokenizer)
    second = changes(spark, [(1, "one", "b", "xx", 1, False), (1, "old", "a", "xx", 0, False), (2, None, None, None, 1, True), (9, None, None, None, 1, True)])
    assert kept.commit("second", second, tokenizer)
    assert by_group(kept.totals()) == {("b", "xx"): (2, 1)}


def test_an_unfinished_batch_does_not_count(spark, scratch, tokenizer):
    kept = TokenTotals(spark, scratch)
    spark.range(1).select(F.lit("lost").alias("source")).write.parquet(f"{scratch}/data/stopped/totals")
    assert kept.totals().count() == 0
    assert kept.commit("next", changes(spark, [(1, "one", "a", "xx", 0, False)]), tokenizer)
    assert by_group(kept.totals()) == {("a", "xx"): (1, 1)}


def test_totals_are_the_same_in_any_order(spark, scratch, tokenizer):
    batches = {
        "new": [(1, "one two three", "a", "xx", 1, False), (2, "one two", "a", "xx", 0, False), (3, "one", "b", "xx", 0, False)],
        "revised": [(1, "one two", "b", "xx", 2, False), (2, None, None, None, 2, True), (3, "one two three", "b", "xx", 0, False)],
        "late": [(1, "one", "a", "xx", 0, False), (2, "one two three", "a", "xx", 1, False), (None, "one", "c", None, 0, False), (None, "one", "c", None, 5, False)],
    }
    want = {("b", "xx"): (2, 5), ("c", None): (2, 2)}
    for k, order in enumerate(permutations(batches)):
        kept = TokenTotals(spark, f"{scratch}/{k}")
        assert all(kept.commit(name, changes(spark, batches[name]), tokenizer) for name in order)
        assert by_group(kept.totals()) == want
    other = ("other", tokenizer[1])
    assert kept.commit("new", changes(spark, batches["new"]), other) and not kept.commit("new", changes(spark, batches["new"]), other)
    assert by_group(kept.totals().where("tokenizer = 'other'")) == {("a", "xx"): (2, 5), ("b", "xx"): (1, 1)}


def test_long_blanks_count_as_the_tokenizer_would(tokenizer):
    encoding = _encoding(tokenizer[1])
    for text in (" " * 30_000 + "end", "a" + "\n" * 20_001, "a \n" + " \t" * 9_000 + "b" + " " * 12_000 + "!", "\u2003" * 15_000 + "x", " " * 9_999 + "x"):
        assert text_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert text_tokens(encoding, "a" + " " * 2_000_000 + "b") > 2
