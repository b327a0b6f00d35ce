"""Line-first cleaning of documents.

Rules look at one line at a time: its punctuation, whether it is navigation, and whether it is
boilerplate. Lines that fail are removed, and a document that loses too much of its text is rejected
as a whole.

Boilerplate is what notices say in so many words, and whatever short line a source puts into many of its
documents, in any language. The latter are counted first, by hashes of lines; the documents themselves are
only scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import WORD, read_table

#: The characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Navigation: short items between separators.
MENU = r"(?:[|»›•>·][^|»›•>·]{0,40}){3}"
#: Boilerplate: phrases of notices that sites put around their texts.
NOTICES = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "sign up for our newsletter",
    "click here to",
)
#: Most characters of a notice; a longer line is a paragraph, whatever it mentions.
LONGEST_NOTICE = 200


def line_passes(line: Column) -> Column:
    """Whether a line is prose as far as its punctuation, layout and phrases tell. Blank lines pass.

    Prose has fewer symbols, exclamation and question marks than one for every two words.
    """
    marks = F.length(F.regexp_replace(line, r"[^#*$%&<>!?]", ""))
    words = F.size(F.split(line, r"[\x20\t]+"))
    notice = (F.length(line) <= LONGEST_NOTICE) & line.rlike("(?i)" + "|".join(NOTICES))
    return (marks <= words / 2) & ~line.rlike(MENU) & ~notice


def line_hash(line: Column) -> Column:
    """A hash of a line that is short enough for a notice and has three words at least; null for others."""
    return F.when((F.length(line) <= LONGEST_NOTICE) & line.rlike(rf"{WORD}\s+{WORD}\s+{WORD}"), F.xxhash64(F.trim(line)))


def source_notices(docs: DataFrame, least_share: float = 0.05, least_documents: int = 10) -> DataFrame:
    """``(source, notices)``: hashes of the short lines that a source puts into many of its documents.

    A notice follows other text each time, while the lines of copied documents follow the same line in every
    copy. So a line counts once for each different line before it. These counts must reach ``least_share`` of the
    source's documents, which bounds the notices of a source by its lines per document over that share, and half
    of the line's occurrences, which lines of copies with small changes don't. A document's first line is no notice.
    """
    source = F.coalesce("source", F.lit("")).alias("source")
    filled = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    before = F.concat(F.array(F.lit(None).cast("long")), F.transform("filled", lambda line: F.xxhash64(line)))
    pair = lambda line, last: F.struct(line_hash(line).alias("line"), last.alias("before"))
    lines = docs.select(source, filled.alias("filled")).select("source", F.inline(F.zip_with("filled", before, pair)))
    pairs = lines.where("line is not null and before is not null").groupBy("source", "line", "before").agg(F.count("*").alias("n"))
    counts = pairs.groupBy("source", "line").agg(F.count("*").alias("different"), F.sum("n").alias("n"))
    sizes = docs.groupBy(source).agg(F.count("*").alias("documents"))
    often = (F.col("different") >= F.greatest(F.lit(least_documents), least_share * F.col("documents"))) & (2 * F.col("different") >= F.col("n"))
    return counts.where(F.col("different") >= least_documents).join(sizes, "source").where(often).groupBy("source").agg(F.collect_list("line").alias("notices"))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside runs of ``window`` words that the text has twice or more.

    Runs are compared by a 64-bit hash, built from hashes of runs of half the length; ``window`` is
    a power of two. Where no run repeats, nothing more is computed.
    """
    bind = lambda value, use: F.transform(F.array(value), use)[0]  # computed once, used more than once
    pairs = lambda hashes, gap: bind(hashes, lambda h: F.zip_with(h, F.slice(h, gap + 1, F.greatest(F.size(h) - gap, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
    runs, gap = F.transform(words, lambda w: F.xxhash64(w)), 1
    while gap < window:
        runs, gap = pairs(runs, gap), 2 * gap

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, a, i: F.coalesce(F.get(s, i)["h"] == a["h"], F.lit(False))
        starts = bind(placed, lambda s: F.filter(s, lambda a, i: same(s, a, i - 1) | same(s, a, i + 1)))
        state = lambda total, last: F.struct(total.alias("total"), last.alias("last"))
        return F.aggregate(
            F.array_sort(F.transform(starts, lambda a: a["i"])),
            state(F.lit(0), F.lit(-window)),
            lambda s, i: state(s["total"] + F.least(F.lit(window), i - s["last"]), i),
            lambda s: s["total"],
        )

    whole = lambda h: F.slice(h, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))
    return bind(runs, lambda r: bind(whole(r), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def clean_lines(docs: DataFrame, most_lost: float = 0.7) -> DataFrame:
    """``(doc_id, cleaned, measures..., base_failed, kept)`` for every row of ``docs``.

    ``cleaned`` has the lines that pass the rules. A document is kept when its base measures are fine and
    the lines removed hold at most ``most_lost`` of its characters. A null text counts as empty, and an
    empty text is not kept. Repeated rows each give a row, and rows without a source share one. Columns other
    than doc_id, text and source aren't read.
    """
    notices = save_table(source_notices(docs), "source-notices")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split("text", "\n", -1)
    filled = F.filter("lines", lambda line: line.rlike(WORD))
    known_notice = lambda line: F.coalesce(F.array_contains("notices", line_hash(line)), F.lit(False))
    removed = F.col("n_chars") - F.length(F.array_join("passed", "\n"))
    # Each step stands on columns of the step before, so the words and lines are split once.
    return (
        docs.select("doc_id", text.alias("text"), F.coalesce("source", F.lit("")).alias("source"))
        .join(notices, "source", "left")
        .select("doc_id", "text", "notices", F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.length("text").alias("n_chars"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            filled.alias("filled"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.filter("lines", lambda line: line_passes(line) & ~known_notice(line)).alias("passed"),
        )
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols",
            (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
            (removed <= most_lost * F.col("n_chars")).alias("enough"),
            F.array_join("passed", "\n").alias("cleaned"),
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("enough"))
        .drop("enough")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("cleaned")
