"""Main text of web pages, with boilerplate found from the pages of each host.

Pages of one host are filled from common templates.  What belongs to a template
shows in how often it occurs: tokens that have the same number of occurrences
on every page of the host form an equivalence class.  A class that holds markup
as well as text, on most of the host's pages, is part of the template, and its text (a
slogan, "Read more") is the same everywhere, inside articles too.  A token is identified together
with the elements around it, so classes nest as the elements do.  The text that
is left fills the template's slots.

Slots in menus, headers, footers, sidebars, notices, adverts, forms and comments are dropped by the
element or class name that encloses them, unless that only frames the article.  Of the
others, those inside articles or those outside are the page's text, whichever are longer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.url_filters import url_host
from feedweave.session import checkpointed

# A class is template text from this many different pages of a host on.
MIN_PAGES = 10
# Hosts' template texts are broadcast up to this many entries of 8 bytes.
MAX_BROADCAST_TEXTS = 1_000_000

# No alternative looks past the next "<" unless it consumes what it has read, so
# broken markup takes linear time too.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<attrs>(?:[^<>"']|"[^"<]*+"|'[^'<]*+')*+)>
      | <(?P<end2>/?)(?P<name2>[a-z][^\s/<>]*)[^<>]*>
      | <[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_ELEMENTS = set("head nav header footer aside menu button dialog".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that only say what kind of part a class names: "comment-list" is comments, "share-price" is not sharing.
STRUCTURE_WORDS = set(
    "area bar block body bottom box button buttons col column container content form global group holder icon "
    "icons id inner item items js left link links list main outer page panel primary right row secondary section "
    "site slot thread top unit wrap wrapper zone".split())
ARTICLE_ELEMENTS = {"article", "main"}


class Slot(NamedTuple):
    """A piece of text with the elements around it: ``doubtful`` are those that look like boilerplate by their
    class or because they are forms, ``article`` is the outermost article (0 if none)."""
    text: str
    path: int
    article: int
    doubtful: tuple[int, ...]
    new_block: bool


class Element(NamedTuple):
    """An open element; ``path`` is a hash of the names from the root to it."""
    name: str
    path: int
    dropped: bool
    article: int
    doubtful: tuple[int, ...]


def named_boilerplate(name: str, attrs: str) -> bool:
    """Whether an element's class, id or role names it as none of the page's own text."""
    if not attrs or name in ("html", "body", "main") or (name in INLINE and name != "a"):
        return False
    for value in NAMES.findall(attrs):
        for token in value.strip("\"'").lower().split():
            words = {word for word in re.split(r"[^a-z]+", token) if word}
            if words & BOILERPLATE_NAMES and words <= BOILERPLATE_NAMES | STRUCTURE_WORDS:
                return True
    return False


def read_page(html: str) -> tuple[list[int], list[Slot]]:
    """The markup tokens of a page, each with the elements around it, and the
    pieces of text outside boilerplate elements."""
    markup, slots = [], []
    open_elements = [Element("", 0, False, 0, ())]
    open_names: Counter[str] = Counter()
    at, new_block, number = 0, True, 0

    def add_text(text: str) -> None:
        nonlocal new_block
        top = open_elements[-1]
        if text and not top.dropped:
            slots.append(Slot(text, top.path, top.article, top.doubtful, new_block))
            new_block = False

    for token in MARKUP.finditer(html):
        add_text(html[at:token.start()])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            new_block = True
        elif name == "br":
            add_text(" ")
        if token["end"] or token["end2"]:
            while open_names[name]:
                closed = open_elements.pop().name
                open_names[closed] -= 1
                if closed == name:
                    break
            continue
        top = open_elements[-1]
        path = xxhash.xxh64_intdigest(name, top.path)
        if not top.dropped:
            markup.append(path)
        # Paragraphs and inline elements are often left open, so they are no
        # surroundings unless they are boilerplate themselves.
        number += 1
        dropped = top.dropped or name in BOILERPLATE_ELEMENTS
        doubtful = name == "form" or named_boilerplate(name, (token["attrs"] or "").strip("/ "))
        if name not in VOID and (dropped != top.dropped or doubtful or (name not in INLINE and name != "p")):
            article = top.article or (number if name in ARTICLE_ELEMENTS and not doubtful else 0)
            open_elements.append(Element(name, path, dropped, article, (*top.doubtful, number) if doubtful else top.doubtful))
            open_names[name] += 1
    add_text(html[at:])
    return markup, slots


def size_by(slots: list[Slot], key) -> Counter:
    """Characters of text, without white space at the ends, by each of ``key(slot)``."""
    sizes: Counter = Counter()
    for slot in slots:
        for k in key(slot):
            sizes[k] += len(slot.text.strip())
    return sizes


def own_slots(slots: list[Slot]) -> list[Slot]:
    """The slots outside doubtful elements.  A doubtful element that holds the page's
    longest article, or a form with most of its text, is only a frame and doesn't count."""
    frames: set[int] = set()
    if any(s.doubtful for s in slots):
        articles = size_by(slots, lambda s: [s.article] if s.article else [])
        if articles:
            longest = max(articles, key=articles.get)
            # What is open around all of the article's text stands round the article itself.
            frames = set.intersection(*(set(s.doubtful) for s in slots if s.article == longest))
        held = size_by(slots, lambda s: s.doubtful[:1])
        frames |= {e for e, size in held.items() if not articles and 2 * size > size_by(slots, lambda s: [0])[0]}
    return [s for s in slots if frames.issuperset(s.doubtful)]


def text_key(slot: Slot) -> int:
    """64-bit key of a slot's text and the elements around it."""
    return xxhash.xxh64_intdigest(" ".join(slot.text.split()), slot.path) - (1 << 63)


def main_text(html: str, template_texts: frozenset[int] = frozenset()) -> str:
    """The text of a page's slots: character references decoded, white space
    within a block reduced to single spaces, blocks joined by line feeds.

    Articles are the page's text if they hold at least half of what is left; otherwise
    they are teasers beside it.
    """
    slots = own_slots(read_page(html)[1])
    if template_texts:
        filled = [s for s in slots if not s.text.strip() or text_key(s) not in template_texts]
        size = size_by(filled, lambda s: [0])[0]
        # Text that a site repeats on most pages but that leaves little else on this one is what the page is about.
        if 4 * size > size_by(slots, lambda s: [0])[0]:
            slots = filled
    inside = size_by(slots, lambda s: [s.article > 0])
    slots = [s for s in slots if (s.article > 0) == (inside[True] >= inside[False])] if inside[True] else slots
    blocks: list[list[str]] = []
    for slot in slots:
        if slot.new_block or not blocks:
            blocks.append([])
        blocks[-1].append(slot.text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def template_texts(pages: DataFrame, host: Column, html_col: str = "html",
                   min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, texts)``: keys of the texts that belong to each host's template.

    Copies of a page count once, as they would make its own text look like a
    template.  Occurrence vectors are compared by two commutative sums over the
    distinct pages, so a host's pages are never gathered.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = pa.struct([("key", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int64())])
        for batch in batches:
            hosts, hashes, tokens = [], [], []
            for where, html in zip(batch.column(0), batch.column(1)):
                page = html.as_py() or ""
                markup, slots = read_page(page)
                texts = [text_key(s) for s in own_slots(slots) if s.text.strip()]
                if texts:
                    hosts.append(where.as_py())
                    hashes.append(xxhash.xxh64_intdigest(page) - (1 << 63))
                    tokens.append([{"key": key, "is_text": is_text, "n": n} for is_text, found in
                                   ((False, Counter(path - (1 << 63) for path in markup)), (True, Counter(texts)))
                                   for key, n in found.items()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(hashes, pa.int64()), pa.array(tokens, pa.list_(token))],
                ["host", "page", "tokens"])

    entry = F.xxhash64("page", "n")
    tokens = (pages.select(host.alias("host"), html_col)
              .mapInArrow(read, "host string, page long, tokens array<struct<key: long, is_text: boolean, n: long>>")
              .dropDuplicates(["host", "page"])
              .select("host", "page", F.inline("tokens"))
              .groupBy("host", "key", "is_text")
              .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.shiftrightunsigned(entry, 33)).alias("v1"),
                   F.sum(entry.bitwiseAND(F.lit(0x7FFFFFFF))).alias("v2"))
              .where(F.col("pages") >= min_pages))
    classes = (tokens.groupBy("host", "pages", "v1", "v2")
               .agg(F.bool_or(~F.col("is_text")).alias("has_markup"),
                    F.collect_list(F.when(F.col("is_text"), F.col("key"))).alias("texts")))
    # The outermost markup is on every page of the host, so the largest class tells their number.
    found = classes.groupBy("host").agg(
        F.max("pages").alias("all"), F.collect_list(F.when(F.col("has_markup"), F.struct("pages", "texts"))).alias("c"))
    common = F.filter("c", lambda c: c["pages"] * 2 >= F.col("all"))
    return found.select("host", F.flatten(F.transform(common, lambda c: c["texts"])).alias("texts")).where("size(texts) > 0")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 name: str = "text") -> DataFrame:
    """``pages`` plus the column ``name`` with each page's main text.

    Every row is kept; a null or empty page gives an empty text.  Pages whose
    URL is null or has no host count as one host.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", frozenset(t.as_py() or ()))
                         for h, t in zip(html, texts)], pa.string())

    host = url_host(F.col(url_col))
    templates = (checkpointed(template_texts(pages, host, html_col))
                 .select(F.col("host").alias("__host"), F.col("texts").alias("__texts")))
    size = templates.agg(F.sum(F.size("__texts") + 8)).first()[0] or 0
    side = F.broadcast(templates) if size <= MAX_BROADCAST_TEXTS else templates
    return (pages.withColumn("__host", host).join(side, "__host", "left")
            .withColumn(name, extract.asNondeterministic()(F.col(html_col), F.col("__texts")))
            .select(*[c for c in pages.columns if c != name], name))
