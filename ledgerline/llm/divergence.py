"""How far the sources of a language differ in their words, and which words set each of them apart.

Word shares are whole billionths, so every figure is exact. A measure of two shares depends on two counts
alone: words are therefore grouped into cells of equal counts, and the measure is taken once for each cell,
times its number of words. Only the cells with the largest values are turned back into words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.functions.numeric import int_div
from ledgerline.llm.common import read_table

#: Bytes of words stay, A-Z in lower case; all others become blanks. Bytes from 0x80 belong to longer characters.
FOLD = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
#: Different words that a task counts before it passes the counts on.
MOST_WORDS = 500_000
COUNTS = "lang string, source string, term string, count long, docs long"

SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
kept AS (
  SELECT lang, term, sum(n) AS n FROM (
    SELECT lang, unnest(list_distinct(terms)) AS term, 0 AS n, 1 AS docs FROM d
    UNION ALL SELECT lang, unnest(terms), 1, 0 FROM d)
  GROUP BY ALL HAVING sum(docs) >= 10),
counted AS (SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM d) GROUP BY ALL),
dense AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.n::HUGEINT AS lang_n
  FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k USING (lang) LEFT JOIN counted c USING (lang, source, term)),
shares AS (
  SELECT *, 1 + 1000000000 * (n + 2) // (sum(n) OVER s + 2 * count(*) OVER s) AS p,
    1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER s + 2 * count(*) OVER s) AS q
  FROM dense WINDOW s AS (PARTITION BY lang, source)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item FROM (SELECT DISTINCT lang, source FROM d) a
  JOIN (SELECT DISTINCT lang, source FROM d) b ON a.lang = b.lang AND a.source <> b.source),
found AS (
  SELECT p.lang, p.source, 'pair' AS part, p.item, coalesce(v.value, 0) AS value FROM pairs p LEFT JOIN (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) v USING (lang, source, item)
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
WHERE part = 'pair' OR rank <= 10
"""


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, and an empty word for each of these groups."""
    counts: defaultdict[tuple, Counter] = defaultdict(Counter)
    docs: defaultdict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            words = [b"", *found]
            yield pa.record_batch(
                [
                    pa.array([lang] * len(words)), pa.array([source] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(docs[lang, source].__getitem__, found)], pa.int64()),
                ],
                ["lang", "source", "term", "count", "docs"],
            )
        counts.clear()
        docs.clear()

    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
        for group, text in zip(groups, batch["text"].cast(pa.binary()), strict=True):
            words = text.as_py().translate(FOLD).split()
            counts[group].update(words)
            docs[group].update(set(words))
        if sum(map(len, counts.values())) > MOST_WORDS:
            yield from rows()
    yield from rows()


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word in billionths, at least 1; exact for counts of any size."""
    part = (count + 2).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)")
    return int_div(part, (total + 2 * terms).cast("decimal(28,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return int_div((p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source of ``docs``.

    Words are runs of letters A-Z, in any case, and of characters beyond ASCII; a language keeps those that at
    least ``least_docs`` of its documents have. Part ``pair`` gives the distance to each other source of the
    language, part ``term`` the ``top`` words that the source uses more than its language does. Equal values are
    ranked by item in UTF-8 order. A null text, language or source counts as empty. Repeated rows count each
    time. A source without kept words still has its pairs; an empty table gives no rows. Other columns aren't read.
    """
    slim = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    word = Window.partitionBy("lang", "term")
    counted = (
        slim.mapInArrow(count_words, COUNTS).repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumns({"lang_docs": F.sum("docs").over(word), "lang_count": F.sum("count").over(word), "nth": F.row_number().over(word.orderBy("source"))})
        .where((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
        .select("lang", "source", "term", "count", "lang_count", "nth")
    )
    counted = save_table(counted, "word-counts")
    words = counted.where("term <> ''")
    by_lang = counted.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if((F.col("nth") == 1) & (F.col("term") != "")).alias("terms"))
    groups = save_table(counted.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(by_lang, "lang"), "word-totals")
    return source_distances(words, groups).unionByName(telling_words(words, groups, top))


def source_distances(words: DataFrame, groups: DataFrame) -> DataFrame:
    """Distances of all pairs of sources of a language, summed over all its words.

    A pair's words fall into those of both sources, of one and of none. Each source's cells are first taken as if
    the other had none of their words; the cells that they share then make good the difference.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    pairs = groups.join(other, "lang").where("source <> item")
    p = lambda count: share(F.col(count) if isinstance(count, str) else count, F.col("total"), F.col("terms"))
    q = lambda count: share(F.col(count) if isinstance(count, str) else count, F.col("item_total"), F.col("terms"))
    none = F.lit(0)
    absent = distance(p(none), q(none))
    alone = words.groupBy("lang", "source", "count").agg(F.count("*").alias("n"))
    one_sided = alone.join(pairs, ["lang", "source"]).select("lang", "source", "item", (F.col("n") * (distance(p("count"), q(none)) - absent)).alias("value"))
    mirrored = lambda part: part.unionByName(part.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    second = words.select("lang", "term", F.col("source").alias("item"), F.col("count").alias("item_count"))
    shared = (
        words.select("lang", "term", "source", "count").join(second, ["lang", "term"]).where("source < item")
        .groupBy("lang", "source", "item", "count", "item_count").agg(F.count("*").alias("n"))
    )
    both = distance(p("count"), q("item_count")) - distance(p("count"), q(none)) - distance(p(none), q("item_count")) + absent
    two_sided = shared.join(pairs, ["lang", "source", "item"]).select("lang", "source", "item", (F.col("n") * both).alias("value"))
    without_words = pairs.select("lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * absent).otherwise(0).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        without_words.unionByName(mirrored(one_sided)).unionByName(mirrored(two_sided))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    )


def telling_words(words: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` words of each source by distance to their language, among those it uses more."""
    group, cell = ["lang", "source"], ["lang", "source", "count", "lang_count"]
    p, q = share(F.col("count"), F.col("total"), F.col("terms")), share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    cells = (
        words.groupBy(*cell).agg(F.count("*").alias("n")).join(groups, group)
        .select(*cell, "n", p.alias("p"), q.alias("q")).where("p > q").select(*cell, "n", distance(F.col("p"), F.col("q")).alias("value"))
    )
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    largest = cells.groupBy(*group, "value").agg(F.sum("n").alias("n")).withColumn("nth", F.row_number().over(falling)).where(F.col("nth") <= top)
    before = F.coalesce(F.sum("n").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = largest.withColumn("before", before).where(F.col("before") < top).select(*group, "value", "before")
    named = words.join(cells.drop("n").join(reached, [*group, "value"]), cell)
    within = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    return (
        named.withColumn("within", within).where(F.col("within") <= top)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", (F.col("before") + F.col("within")).cast("int").alias("rank"))
        .where(F.col("rank") <= top)
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between sources and their telling words, over whole texts of the documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
