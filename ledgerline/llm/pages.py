"""Main text of web pages, with each site's template deduced from its own pages.

Pages of one host come from one template. Its tokens are elements and pieces of text, those inside the
article included; a token's occurrence vector says which pages of the host have it. A text that a page
repeats is a token of its own each time. Tokens with equal vectors form an equivalence class, and a class is
taken for template when it holds elements, spans enough pages and so repeats whole. Vectors are never
collected: each page adds a hash of its text, so equal vectors have equal sums.

Pages with the same text count as one, since a copied article repeats whole too and isn't template. For the
same reason the texts of a class stay if they are nearly all that its pages say.

The classes nest by the elements that contain one another. A template element that holds nearly all text
that varies is the slot of the article; text that belongs to a class itself is template and goes, inside the
slot as well. The page's title stays wherever it stands, and so do headings such as "Ingredients" that lead to text
of the page's own. What the names of elements say about menus, forms, adverts and comments goes too. Hosts with
too few pages for a template, and pages without the slot, are read by these names alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import read_table

#: Attributes of a tag up to its end. A quote counts only after an equals sign, and what never ends goes on to the
#: end of the page. Nothing here is read twice, so the time for a page grows with its length, however broken it is.
REST_OF_TAG = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+(?:>|\Z)"""
#: Comments, elements whose content isn't text, tags, declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|svg|select|textarea|button|object|canvas)\b" + REST_OF_TAG + r".*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)(" + REST_OF_TAG + ")"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div h1 main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when the next one begins, even without an end tag.
_ENDS_PARAGRAPH = "address article aside blockquote dd div dl dt footer form h1 h2 h3 h4 h5 h6 header li main nav ol p section table tbody td th thead tr ul"
ENDED_BY = {tag: frozenset(["p"]) for tag in _ENDS_PARAGRAPH.split()} | {
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "tr": frozenset(["tr", "td", "th", "p"]),
}
#: Containers told apart around a block, from the outside in; articles lie far less deep.
DEEPEST = 100
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var img wbr".split()
)
#: Elements around an article, by tag and by the words of their class, id or role.
OUTSIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget footer masthead "
    "header comment comments respond reply replies disqus discussion share sharing social newsletter subscribe subscription signup login "
    "search related recommended complementary contentinfo".split()
)
ARTICLE_KEYS = frozenset(("article", "main"))
#: Fewest different pages that show a template.
LEAST_PAGES = 4
#: Largest share of its pages' text that a template's own texts have; beyond it the pages are copies with small changes.
MOST_FIXED = 0.8
#: Share of the varying text that the slot of the article holds.
NEARLY_ALL = 0.8


def blocks(html: str | None) -> Iterator[tuple[str, tuple[str, ...], bool]]:
    """Text of each block outside menus, adverts and the like, the containers around it from the outside in, and whether it is a heading."""
    open_tags: list[tuple[str, bool, bool]] = []  # tag, whether it is a container, whether it is outside the article
    counts: dict[str, int] = defaultdict(int)
    containers: list[str] = []
    parts: list[str] = []
    outside, at, html = 0, 0, html or ""

    def text() -> str:
        found = " ".join(unescape("".join(parts)).split())
        parts.clear()
        return found

    def close() -> str:
        nonlocal outside
        tag, held, out = open_tags.pop()
        counts[tag] -= 1
        outside -= out
        if held:
            containers.pop()
        return tag

    for m in MARKUP.finditer(html):
        if not outside and m.start() > at:
            parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        if found := text():
            yield found, tuple(containers), bool(open_tags) and open_tags[-1][0] in HEADINGS
        if tag in EMPTY:
            continue
        if not m[2]:
            while open_tags and open_tags[-1][0] in ENDED_BY.get(tag, ()):
                close()
            names = [(a or b or c).lower() for a, b, c in NAMED.findall(m[4])] if len(m[4]) > 1 else []
            words = {w for n in names for w in re.split(r"[^a-z0-9]+", n)}
            if counts["article"] or counts["main"]:
                words.discard("header")  # an article's own header holds its title
                out = tag in OUTSIDE_TAGS
            else:
                out = tag in OUTSIDE_TAGS or tag == "header"
            out = out or tag not in ("html", "body", "article", "main") and not words.isdisjoint(OUTSIDE_WORDS)
            holds = tag in CONTAINERS and len(containers) < DEEPEST
            open_tags.append((tag, holds, out))
            counts[tag] += 1
            outside += out
            if holds:
                containers.append(".".join([tag, *names[:1]]))
        elif counts[tag]:
            while close() != tag:
                pass
    if not outside and at < len(html):
        parts.append(html[at:])
    if found := text():
        yield found, tuple(containers), False


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def elements_around(containers: tuple[str, ...]) -> set[str]:
    """Names of the elements around a block, with and without their class or id; the page itself has an empty name."""
    return {"", *containers, *(c.partition(".")[0] for c in containers)}


def text_tokens(texts: list[str]) -> list[int]:
    """A hash for each text, never 0, that also tells the first occurrence on the page from the second."""
    seen: dict[str, int] = defaultdict(int)
    tokens = []
    for text in texts:
        seen[text] += 1
        tokens.append(_hash(f"{seen[text]} {text}") or 1)
    return tokens


def page_tokens(html: str | None) -> tuple[int, int, dict[tuple[str, int], int]]:
    """A hash of a page's text, its length, and the characters in each token, an element's name or a text's hash."""
    found = list(blocks(html))
    texts = [text for text, *_ in found]
    tokens: dict[tuple[str, int], int] = defaultdict(int)
    for (text, containers, _), token in zip(found, text_tokens(texts), strict=True):
        tokens["", token] = len(text)
        for name in elements_around(containers):
            tokens[name, 0] += len(text)
    return _hash("\n".join(texts)), sum(map(len, texts)), tokens


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, slot, fixed)``: the element that holds a host's articles, and hashes of its template's texts.

    ``pages`` has host and html. Hosts with too few different pages are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                content, page_chars, tokens = page_tokens(html.as_py())
                rows += [(host, name, text, content, chars, page_chars) for (name, text), chars in tokens.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "name", "text", "content", "chars", "page_chars"])

    found = pages.select("host", "html").mapInArrow(count, "host string, name string, text long, content long, chars long, page_chars long")
    different = found.groupBy("host", "name", "text", "content").agg(F.max("chars").alias("chars"), F.max("page_chars").alias("page_chars"))
    tokens = different.groupBy("host", "name", "text").agg(
        F.count("*").alias("pages"), F.sum(F.shiftrightunsigned("content", 32)).alias("vector"), F.sum("chars").alias("chars"), F.sum("page_chars").alias("page_chars")
    ).where(F.col("pages") >= LEAST_PAGES)
    # One row for each class; its tokens have equal vectors.
    is_text = F.col("text") != 0
    tag = F.substring_index("name", ".", 1)
    # Of elements that hold nearly all text, those named as articles come first, then the innermost.
    element = F.struct(F.when(tag == "article", 0).when(tag == "main", 1).otherwise(2).alias("kind"), "chars", (F.col("name") == "").alias("page"), "name")
    classes = tokens.groupBy("host", "pages", "vector").agg(
        F.collect_list(F.when(~is_text & (tag != "h1"), element)).alias("elements"),
        F.collect_list(F.when(is_text, F.col("text"))).alias("texts"),
        F.coalesce(F.sum(F.when(is_text, F.col("chars"))), F.lit(0)).alias("fixed_chars"),
        F.max("page_chars").alias("page_chars"),
        F.max(~is_text).alias("repeats_whole"),
    ).where("repeats_whole")
    template = F.col("fixed_chars") <= MOST_FIXED * F.col("page_chars")
    whole = classes.groupBy("host").agg(
        F.max("page_chars").alias("all_chars"), F.sum(F.when(template, F.col("fixed_chars")).otherwise(0)).alias("fixed_chars"),
        F.flatten(F.collect_list("elements")).alias("elements"), F.flatten(F.collect_list(F.when(template, F.col("texts")))).alias("fixed"),
    )
    holding = F.array_sort(F.filter("elements", lambda e: e["chars"] >= NEARLY_ALL * (F.col("all_chars") - F.col("fixed_chars"))))
    return whole.select("host", F.get(holding, F.lit(0))["name"].alias("slot"), "fixed")


def main_text(html: str | None, slot: str | None, fixed: list[int] | None) -> str:
    """The text of a page's article: its blocks, one to a line.

    A heading that a site repeats stays if it leads to text that the site doesn't repeat.
    """
    found = [(text, elements_around(containers), heading) for text, containers, heading in blocks(html)]
    inside = [slot in around for _, around, _ in found]
    if any(inside):
        inside = [held or "h1" in around for held, (_, around, _) in zip(inside, found, strict=True)]
    else:
        inside = [not ARTICLE_KEYS.isdisjoint(around) for _, around, _ in found]
    if not any(inside):
        inside = [True] * len(found)
    known = frozenset(fixed or ())
    tokens = text_tokens([text for text, *_ in found]) if known else [0] * len(found)
    lines, leads = [], False
    for (text, _, heading), held, token in reversed(list(zip(found, inside, tokens, strict=True))):
        leads = held and (token not in known or heading and leads)
        if leads:
            lines.append(text)
    return "\n".join(reversed(lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``.

    The text has the blocks of the article in page order, one to a line, with character references decoded and
    white space collapsed. A null or empty page, and one that has nothing but menus and the like, has an empty
    text. Pages without a host in their url share one template. Repeated rows each give a row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    known = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"), host.alias("host"))
    templates = save_table(deduce_templates(known), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), s.as_py(), f.as_py()) for h, s, f in zip(batch["html"], batch["slot"], batch["fixed"], strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = known.join(templates, "host", "left").select("page_id", "url", "html", "slot", "fixed").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
