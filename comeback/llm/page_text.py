"""Main text of web pages: their markup, and a suffix array per host that finds boilerplate.

Pages of one host share menus, notices and adverts word for word. Their word
streams are laid end to end and sorted by suffix; long runs of words found on
several pages are boilerplate and go, unique runs stay. On hosts too large for
one suffix array, the pages of every run are counted by its hash. Markup decides where it
is clear: a passage inside the article stays even if other articles quote it,
and navigation goes even if only one page has it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches
from comeback.sources.store import write_scratch

MAIN, PLAIN = 1, 0
CHUNK_PAGES = 2048
RUN_WORDS, RUN_PAGES = 8, 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that don't end the block around them.
WITHIN_BLOCKS = INLINE | frozenset("button canvas img input label object script select style svg template noscript".split())
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer head header iframe label menu nav noscript object option script select style svg template textarea title".split()
)
# Words of class, id and role attributes that mark parts around the article, or a layout that has such parts.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Open elements that a new one of the same family ends.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text; most parts around the article are left out at once.

    Forms, and elements whose attributes speak of such parts, may also be the
    layout around the whole page. Their text is kept with the number of its
    holder, the innermost such element; 0 stands for none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []  # place, and text by holder
        self.parts: list[tuple[int, str]] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # name, whether left out, holder, whether in the article
        self.parents, self.forms = [0], [0]  # of each holder: the next one around it, the form that it is or is in

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in WITHIN_BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append((0, " "))
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in SIBLINGS.get(tag, ()):
            self.open.pop()
        _, left_out, holder, main = self.open[-1] if self.open else ("", False, 0, False)
        if tag in ("article", "main"):  # a wrapper's class may speak of its sidebar, not of the article
            holder, main = self.forms[holder], True
        if tag in FURNITURE:
            left_out = True
        elif not left_out and tag not in ("html", "body"):
            marked = (name == "hidden" or name in ("class", "id", "role") and value and MARKS.search(value) for name, value in attrs)
            if tag == "form" or any(marked):
                self.parents.append(holder)
                self.forms.append(len(self.forms) if tag == "form" else self.forms[holder])
                holder = len(self.parents) - 1
        if tag not in INLINE or left_out or holder:
            self.open.append((tag, left_out, holder, main))

    def handle_endtag(self, tag: str) -> None:
        if tag not in WITHIN_BLOCKS:
            self.end_block()
        if any(name == tag for name, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        _, left_out, holder, _ = self.open[-1] if self.open else ("", False, 0, False)
        if not left_out:
            self.parts.append((holder, data))

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append((MAIN if self.open and self.open[-1][3] else PLAIN, self.parts))
            self.parts = []

    def layout(self) -> list[bool]:
        """Of each holder: whether it and all around it hold over half of the page's text."""
        sizes = [0] * len(self.parents)
        for _, parts in self.blocks:
            for holder, text in parts:
                sizes[holder] += sum(map(len, text.split()))
        total, shown = sum(sizes), [True]
        for holder in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[holder]] += sizes[holder]
        for holder in range(1, len(sizes)):
            shown.append(shown[self.parents[holder]] and 2 * sizes[holder] > total)
        return shown

    def texts(self, shown: list[bool]) -> list[tuple[int, str]]:
        """The blocks as (place, text), with the text of the holders that are ``shown``."""
        found = ((place, " ".join("".join(text for holder, text in parts if shown[holder]).split())) for place, parts in self.blocks)
        return [(place, text) for place, text in found if text]


def page_blocks(html: str) -> list[tuple[int, str]]:
    """Blocks of a page in order. If it has an article with text, these are the article's alone.

    Without one outside of forms and marked elements, those that hold most of
    the page's text are taken for its layout and hide nothing.
    """
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.texts([True] + [False] * (len(parser.parents) - 1))
    if len(parser.parents) > 1 and not any(place == MAIN for place, _ in blocks):
        blocks = parser.texts(parser.layout())
    return [block for block in blocks if block[0] == MAIN] or blocks


def repeated_words(pages: list[list[str]], least_words: int = RUN_WORDS, least_pages: int = RUN_PAGES) -> list[np.ndarray]:
    """For each page's words: whether a run of ``least_words`` or more that ``least_pages`` pages share covers them.

    The suffix array of all pages laid end to end is sorted by doubling the
    compared length up to ``least_words``, a power of two; suffixes that are
    still equal then start a shared run. Longer runs are covered by their parts.
    """
    ids: dict[str, int] = {}
    stream, owner = [], []
    for page, words in enumerate(pages):
        stream += [ids.setdefault(word, len(ids)) for word in words]
        stream.append(-1 - page)  # no run crosses from page to page
        owner += [page] * (len(words) + 1)
    rank, page_of, length = np.unique(np.array(stream, "int64"), return_inverse=True)[1], np.array(owner), 1
    while length < least_words:
        following = np.full(len(rank), -1, "int64")
        following[: len(rank) - length] = rank[length:]
        rank = np.unique(rank * (len(rank) + 1) + following + 1, return_inverse=True)[1]
        length *= 2
    order = np.lexsort((page_of, rank))
    new_page = np.ones(len(order), bool)
    new_page[1:] = (rank[order][1:] != rank[order][:-1]) | (page_of[order][1:] != page_of[order][:-1])
    shared = (np.bincount(rank[order][new_page]) >= least_pages)[rank]
    edges = np.zeros(len(rank) + length + 1, "int64")
    starts = np.flatnonzero(shared)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    covered = np.cumsum(edges)[: len(rank)] > 0
    ends = np.cumsum([len(words) + 1 for words in pages])
    return [covered[end - len(words) - 1 : end - 1] for end, words in zip(ends, pages)]


def run_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each run of RUN_WORDS words, by its first word."""
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], "uint64")
    found = np.zeros(max(0, len(words) - RUN_WORDS + 1), "uint64")
    for i in range(RUN_WORDS if len(found) else 0):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(found)]
    return found.view("int64")


def covered_words(words: list[str], runs: np.ndarray) -> np.ndarray:
    """For each word: whether one of the ``runs``, given by hash, covers it."""
    starts = np.flatnonzero(np.isin(run_hashes(words), runs))
    covered = np.zeros(len(words), bool)
    for i in range(RUN_WORDS):
        covered[starts + i] = True
    return covered


def without_boilerplate(pages: list[list[tuple[int, str]]], runs: np.ndarray | None = None) -> list[str]:
    """Texts of one host's pages: blocks outside an article lose the runs that the pages share, or else the given ``runs``."""
    streams = [[word for _, text in blocks for word in text.split(" ")] for blocks in pages]
    covers = repeated_words(streams) if runs is None else [covered_words(words, runs) for words in streams]
    texts = []
    for blocks, covered in zip(pages, covers):
        kept, start = [], 0
        for place, text in blocks:
            words = text.split(" ")
            shared = covered[start : start + len(words)]
            start += len(words)
            if place == PLAIN and shared.any():
                text = " ".join(word for word, gone in zip(words, shared) if not gone)
            if text:
                kept.append(text)
        texts.append("\n\n".join(kept))
    return texts


def shared_runs(pages: DataFrame) -> DataFrame:
    """Hashes of the runs that RUN_PAGES pages of a host share, for each ``host`` and ``part`` with a page to clean of them.

    ``pages`` has ``host``, ``part``, ``places`` and ``texts``, a row for each
    page. ``runs`` is spread over several rows, so that none grows with its part.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = np.unique(run_hashes([word for text in row["texts"] for word in text.split(" ")]))
                same = [pa.repeat(pa.scalar(value, kind), len(runs)) for value, kind in (
                    (row["host"], pa.string()), (row["part"], pa.int64()), (int(PLAIN in row["places"]), pa.int32())
                )]
                yield pa.RecordBatch.from_arrays([*same, pa.array(runs)], names=["host", "part", "plain", "run"])

    found = pages.select("host", "part", "places", "texts").mapInArrow(hashed, "host string, part long, plain int, run long")
    by_part = found.groupBy("host", "run", "part").agg(F.count("*").alias("pages"), F.max("plain").alias("plain"))
    on_host = F.sum("pages").over(Window.partitionBy("host", "run"))  # a row for each part at most
    shared = by_part.withColumn("pages", on_host).where((F.col("pages") >= RUN_PAGES) & (F.col("plain") == 1))
    return shared.groupBy("host", "part", F.pmod("run", F.lit(64)).alias("slice")).agg(F.collect_list("run").alias("runs")).drop("slice")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Null and empty pages give an empty text; rows that repeat a page_id are
    extracted one by one and count as pages of their own. Null urls form one host.
    Hosts with over CHUNK_PAGES pages are spread over tasks in parts of about
    that size; what their pages share is counted over all parts.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)", 1))
    sizes = pages.groupBy(host.alias("host")).count().where(F.col("count") > CHUNK_PAGES)
    large = write_scratch(spark, sizes.select("host", F.ceil(F.col("count") / CHUNK_PAGES).alias("parts")), "large-hosts")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            places = pa.array([[place for place, _ in blocks] for blocks in found], pa.list_(pa.int8()))
            texts = pa.array([[text for _, text in blocks] for blocks in found], pa.list_(pa.string()))
            columns = [batch.column(name) for name in ("page_id", "url", "host")]
            yield pa.RecordBatch.from_arrays([*columns, places, texts], names=["page_id", "url", "host", "places", "texts"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, runs, current = [], [], None

        def rows() -> pa.RecordBatch:
            shared = np.concatenate(runs) if runs else None
            texts = without_boilerplate([list(zip(row["places"], row["texts"])) for row in group], shared)
            columns = [pa.array([row["page_id"] for row in group], "int64"), pa.array([row["url"] for row in group], "string")]
            sizes = pa.array([len(text) for text in texts], "int64")
            return pa.RecordBatch.from_arrays([*columns, pa.array(texts, "string"), sizes], names=["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for row in batch.to_pylist():
                other = (row["host"], row["part"]) != current
                if group and (other or len(group) >= 2 * CHUNK_PAGES):
                    yield rows()
                    group = []
                if other:
                    runs, current = [], (row["host"], row["part"])
                if row["runs"] is None:
                    group.append(row)
                else:  # these come before the part's pages
                    runs.append(np.array(row["runs"], "int64"))
        if group:
            yield rows()

    def parsed(some: DataFrame) -> DataFrame:
        found = some.mapInArrow(parse, "page_id long, url string, host string, places array<tinyint>, texts array<string>")
        part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))).alias("part")
        return found.join(F.broadcast(large), "host", "left").select("page_id", "url", "host", part, "places", "texts")

    named = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), "html")

    def of(hosts: DataFrame) -> DataFrame:
        return parsed(named.join(F.broadcast(hosts.select("host")), "host", "left_semi").select(*named.columns))

    dealt = parsed(named).withColumn("runs", F.lit(None).cast("array<long>"))
    if not large.isEmpty():
        # Pages are parsed again where needed, as storing their texts takes more disk than the input.
        to_clean = of(large).where(F.array_contains("places", F.lit(PLAIN).cast("tinyint"))).select("host").distinct()
        to_clean = write_scratch(spark, to_clean, "hosts-to-clean")
        if not to_clean.isEmpty():
            dealt = dealt.unionByName(shared_runs(of(to_clean)), allowMissingColumns=True)
    ordered = dealt.repartition("host", "part").sortWithinPartitions("host", "part", F.col("runs").isNull(), "page_id")
    return ordered.mapInArrow(clean, "page_id long, url string, text string, n_chars long")
