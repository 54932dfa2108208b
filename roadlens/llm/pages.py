"""Extracts the main text of web pages."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.arrays import join_hashes, mix, row_keys, rows_of, text_pieces, words_of
from roadlens.llm.filters import HashFilter
from roadlens.sources.tables import materialize, read_table

# Words that pages of one host must share in a row for the run to count as boilerplate.
REPEATED_WORDS = 8
# Different articles that a host must have before text inside them can count as boilerplate.
LEAST_ARTICLES = 4
# An article of which less than this much would be left is a copy of others, and stays whole.
OWN_PERCENT = 20
# Words whose suffixes a task holds at a time, and bits of the filter of suffixes that may repeat.
WORDS_AT_ONCE = 1 << 21
FILTER_BITS = 1 << 24
# Where a block stands: in an article, in page furniture, or in neither.
ARTICLE, FURNITURE, ELSEWHERE = 0, 1, 2

# A comment, an element whose content is no text, a tag, or a declaration; each may be cut off by the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|object)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
HINTS = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|\b(hidden)\b""", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav search select".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promotion recommended related respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE_NAMES = frozenset(("main", "articlebody"))


def _region(tag: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands; what is inside furniture stays furniture."""
    if outer == FURNITURE or tag in FURNITURE_TAGS or (tag == "header" and outer != ARTICLE):
        return FURNITURE
    names = set()
    for hint in HINTS.finditer(attributes) if attributes.strip(" /") else ():
        if hint[5]:
            return FURNITURE
        names.update(re.split(r"[^a-z0-9]+", (hint[2] or hint[3] or hint[4] or "").lower()))
    if names & FURNITURE_NAMES:
        return FURNITURE
    return ARTICLE if tag in ("article", "main") or names & ARTICLE_NAMES else outer


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The text blocks of a page in order, each with where it stands.

    Character references are decoded and white space becomes single blanks. Elements
    left open end where an element around them does, and a paragraph at the next block.
    """
    blocks, pieces, open_elements, at = [], [], [], 0

    def region() -> int:
        return open_elements[-1][1] if open_elements else ELSEWHERE

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((region(), text))
        pieces.clear()

    for markup in MARKUP.finditer(page):
        pieces.append(page[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag in EMPTY:
            continue
        if markup["close"]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == tag:
                    if open_elements[depth][1] != region() or region() != (open_elements[depth - 1][1] if depth else ELSEWHERE):
                        end_block()
                    del open_elements[depth:]
                    break
            continue
        if tag in BLOCKS:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] in BLOCKS:
                    if open_elements[depth][0] == "p":
                        del open_elements[depth:]
                    break
        inner = _region(tag, markup["attributes"], region())
        if inner != region():
            end_block()
        open_elements.append((tag, inner))
    pieces.append(page[at:])
    end_block()
    return blocks


def _fingerprints(streams: list[str]) -> np.ndarray:
    """A hash of the words of each text and their order."""
    prints = []
    for texts in text_pieces(pa.array(streams, pa.string())):
        words = words_of(texts)
        order = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
        total = np.append(np.uint64(0), np.cumsum(mix(words.hashes + order.astype(np.uint64)), dtype=np.uint64))
        prints.append((total[words.offsets[1:]] - total[words.offsets[:-1]]).view(np.int64))
    return np.concatenate(prints)


class Suffixes(NamedTuple):
    """The suffixes of the word streams of some pages, cut after a few words."""

    leads: np.ndarray
    pages: np.ndarray
    starts: np.ndarray
    is_open: np.ndarray


def suffixes_of(pages: list[list[tuple[int, str]]], hosts: np.ndarray, size: int, in_articles: bool) -> Suffixes:
    """Suffixes of at least ``size`` words of the pages' articles, or of what stands outside them.

    ``leads`` hashes the host, the kind of stream and the first ``size`` words. Suffixes of equal
    lead are neighbours in the host's sorted suffix array and share a prefix of at least that
    length. ``starts`` counts words from the start of the stream; ``is_open`` marks suffixes that
    start outside page furniture.
    """
    streams = [[(p, t) for p, t in page if (p == ARTICLE) == in_articles] for page in pages]
    parts = []
    for texts in text_pieces(pa.array([" ".join(t for _, t in stream) for stream in streams], pa.string())):
        words = words_of(texts)
        here = streams[texts.first_row : texts.first_row + len(texts.offsets) - 1]
        lengths = [(p != FURNITURE, t.count(" ") + 1) for stream in here for p, t in stream]
        is_open = np.repeat([o for o, _ in lengths], [n for _, n in lengths]) if lengths else np.zeros(0, bool)
        own = rows_of(words.offsets)
        leads = join_hashes(words.hashes, size)
        use = np.flatnonzero(own[: len(leads)] == own[size - 1 :][: len(leads)])
        rows = own[use] + texts.first_row
        leads = row_keys(leads[use], hosts[rows] + np.uint64(in_articles))
        parts.append(Suffixes(leads, rows, use - words.offsets[own[use]], is_open[use].astype(bool)))
    return Suffixes(*map(np.concatenate, zip(*parts)))


def _map_pages(pages: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Applies ``work`` to the (host hash, layout, blocks) of many (host, layout, html) pages at a time."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, layouts, blocks, length = [], [], [], 0
        for batch in batches:
            for host, layout, page in zip(*(column.to_pylist() for column in batch.columns)):
                hosts.append(host)
                layouts.append(layout)
                blocks.append(page_blocks(page or ""))
                length += sum(text.count(" ") + 1 for _, text in blocks[-1])
                if length > WORDS_AT_ONCE:
                    yield from work(np.array(hosts, np.int64).view(np.uint64), np.array(layouts, np.int64), blocks)
                    hosts, layouts, blocks, length = [], [], [], 0
        if blocks:
            yield from work(np.array(hosts, np.int64).view(np.uint64), np.array(layouts, np.int64), blocks)

    return pages.mapInArrow(parse, schema)


def suspected_leads(pages: DataFrame, size: int) -> DataFrame:
    """(``host``, ``lead``, ``article``): leads that may repeat enough, and one row per article without a lead.

    Outside articles any open text may repeat. What more than half of a host's articles
    carry is carried by more than half of those that some task holds, wherever they lie; so
    each task names only the leads of such local majorities, and misses none. (Tasks count
    pages. Only where articles without the text are copied over and over can it hide, and stay.)
    """

    def suspect(hosts: np.ndarray, layouts: np.ndarray, blocks: list) -> Iterator[pa.RecordBatch]:
        def rows(host: np.ndarray, lead: np.ndarray | None, article: np.ndarray | None) -> pa.RecordBatch:
            nothing = pa.nulls(len(host), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(host.view(np.int64)), *(nothing if c is None else pa.array(c.view(np.int64)) for c in (lead, article))],
                ["host", "lead", "article"],
            )

        outside = suffixes_of(blocks, hosts, size, False)
        first = np.unique(outside.leads[outside.is_open], return_index=True)[1]
        yield rows(hosts[outside.pages[outside.is_open][first]], outside.leads[outside.is_open][first], None)
        articles = [" ".join(t for place, t in page if place == ARTICLE) for page in blocks]
        has_article = np.array([bool(a) for a in articles])
        yield rows(hosts[has_article], None, _fingerprints(articles)[has_article])
        names, place = np.unique(hosts, return_inverse=True)
        held = np.bincount(place[has_article], minlength=len(names))
        inside = suffixes_of(blocks, hosts, size, True)
        once = np.unique(row_keys(inside.leads, inside.pages), return_index=True)[1]
        leads, first, carriers = np.unique(inside.leads[once], return_index=True, return_counts=True)
        own = inside.pages[once][first]
        most = 2 * carriers > held[place[own]]
        yield rows(hosts[own[most]], leads[most], None)

    return _map_pages(pages, suspect, "host bigint, lead bigint, article bigint")


def suspected_suffixes(pages: DataFrame, wanted: HashFilter, size: int) -> DataFrame:
    """(``host``, ``lead``, ``inside``, ``print``, ``layout``, ``start``, ``open``) of suffixes whose lead passes the filter.

    ``inside`` tells whether the suffix stands in an article. ``print`` is that of the whole
    page or of its article, so that a copy is not a second page or article.
    """

    def select(hosts: np.ndarray, layouts: np.ndarray, blocks: list) -> Iterator[pa.RecordBatch]:
        for inside in (False, True):
            found = suffixes_of(blocks, hosts, size, inside)
            prints = _fingerprints([" ".join(t for place, t in page if place == ARTICLE or not inside) for page in blocks])
            use = np.flatnonzero(wanted.passes(found.leads.view(np.int64)))
            own = found.pages[use]
            columns = [hosts[own].view(np.int64), found.leads[use].view(np.int64), np.full(len(use), inside)]
            columns += [prints[own], layouts[own], found.starts[use], found.is_open[use]]
            names = ["host", "lead", "inside", "print", "layout", "start", "open"]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    schema = "host bigint, lead bigint, inside boolean, print bigint, layout bigint, start bigint, open boolean"
    return _map_pages(pages, select, schema)


def boilerplate(pages: DataFrame, size: int) -> DataFrame:
    """(``layout``, ``covered``) of each page with boilerplate: where its repeated runs of ``size`` words start."""
    suspected = materialize(suspected_leads(pages, size), "suspected_leads")
    wanted = HashFilter(suspected.select("lead"), FILTER_BITS)
    shared = materialize(suspected_suffixes(pages, wanted, size), "suspected_suffixes")
    hosts = suspected.where("article is not null").select("host", "article").distinct()
    hosts = hosts.groupBy("host").agg(F.count("*").alias("host_articles"))
    carriers = (
        shared.groupBy("host", "lead", "inside", "print")
        .agg(F.bool_or("open").alias("open"))
        .groupBy("host", "lead", "inside")
        .agg(F.count("*").alias("prints"), F.bool_or("open").alias("open"))
        .where("open and prints > 1")
    )
    most = (F.col("host_articles") >= LEAST_ARTICLES) & (2 * F.col("prints") > F.col("host_articles"))
    repeated = carriers.join(hosts, "host", "left").where(~F.col("inside") | most).select("lead")
    covered = shared.where("open").join(repeated, "lead").groupBy("layout")
    return covered.agg(F.collect_set(F.struct("inside", "start")).alias("covered"))


def main_texts(pages: DataFrame, url: str = "url", page: str = "html", size: int = REPEATED_WORDS) -> DataFrame:
    """Returns ``row`` (the input row without the page source, as a struct) and ``text`` of each page.

    Runs of at least ``size`` words that different pages of a host share are boilerplate.
    In an article they are only if more than half of the host's articles carry them, on
    hosts with at least ``LEAST_ARTICLES`` different ones, and if the article has other text:
    articles that other pages copy stay whole. Menus, headers, footers, sidebars, notices,
    adverts, forms and comments that are marked up as such go even if they are unique.

    Blocks are joined by line feeds. Null and empty pages have an empty text. Pages without
    a URL count as one host; repeated rows do not make a text boilerplate. An empty table
    gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rest = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != page)).alias("row")
    keyed = pages.select(rest, F.xxhash64(host).alias("host"), F.xxhash64(host, F.col(page)).alias("layout"), F.col(page).alias("page"))
    # Written out, so that a small result is known to be small and the pages need no shuffle to meet it.
    covered = materialize(boilerplate(keyed.select("host", "layout", "page"), size), "covered_words")

    @F.arrow_udf("string")
    def assemble(page: pa.Array, covered: pa.Array) -> pa.Array:
        pages_ = zip(page.to_pylist(), covered.to_pylist())
        return pa.array(["\n".join(_kept(page_blocks(p or ""), c or [], size)) for p, c in pages_], pa.string())

    return keyed.join(covered, "layout", "left").select("row", assemble("page", "covered").alias("text"))


def _kept(blocks: list[tuple[int, str]], covered: list[dict], size: int) -> Iterator[str]:
    """The blocks of a page's main text, without furniture and boilerplate.

    ``covered`` has the start of each repeated run of ``size`` words in the article or outside it.
    """
    repeated = {}
    for inside in (False, True):
        length = sum(text.count(" ") + 1 for place, text in blocks if (place == ARTICLE) == inside)
        repeated[inside] = np.zeros(length, bool)
        for run in covered:
            if run["inside"] == inside:
                repeated[inside][run["start"] : run["start"] + size] = True
    if 100 * (~repeated[True]).sum() < OWN_PERCENT * len(repeated[True]):
        repeated[True][:] = False
    at = {False: 0, True: 0}
    for place, text in blocks:
        words, inside = text.split(" "), place == ARTICLE
        start, at[inside] = at[inside], at[inside] + len(words)
        if place == FURNITURE:
            continue
        marks = repeated[inside][start : at[inside]]
        if not marks.any():
            yield text
            continue
        for is_repeated, run in groupby(zip(marks, words), key=lambda word: word[0]):
            if not is_repeated:
                yield " ".join(word for _, word in run)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_texts(read_table(spark, tables_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
