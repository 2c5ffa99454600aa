"""Main text of web pages by wrappers inferred from the pages of each host.

A page is a stream of container tags and text slots. The streams of one host
are aligned one after another into a union-free regular expression: runs that
follow themselves become repeated groups, parts that some pages lack become
optional, and texts become slots. Each page is then matched against the wrapper
of its host. Text that pages repeat in the same slot belongs to the template,
inside an article too; text that varies is content. Names of tags and classes
decide where a host has too few pages to tell.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.textarrays import pieces
from marquee.session import checkpointed, read_table, run_dir

#: What holds no text of the page, and tags. A head needs no rule of its own, as its end may be left out: all it can hold is here.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*?/>|<title\b(?:(?!</head\s*>|<body\b).)*?(?:</title\s*>|(?=</head\s*>|<body\b)|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Tags that hold other blocks; they make up a page's structure.
CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol dl table menu dialog figure details".split())
#: Tags that end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote hr address figcaption summary option".split())
#: Containers beside the main text, by tag and by a whole name in their class, id or role.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav(?:bar|igation)?|newsletter|notices?|popup"
    r"|promo(?:tions?)?|related|replies|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|toolbar|widgets?"
    r"|(?:ad|ads|advert)[_-](?:banner|box|container|slot|unit|wrapper)|(?:cookie|consent|gdpr)s?[_-](?:banner|bar|consent|notice|popup)"
    r"|comments?[_-](?:area|form|list|section|thread)|disqus_thread|(?:site|page|main)[_-](?:footer|menu|nav|navigation|sidebar)"
    r"|(?:nav|footer|sidebar)[_-](?:bar|left|links|menu|right)|(?:left|right|primary|secondary)[_-](?:menu|nav|navigation|sidebar)"
    r"|related[_-](?:articles|content|links|posts|stories)|(?:share|sharing|social)[_-](?:bar|buttons|icons|links|media)"
    r"|(?:newsletter|subscribe)[_-](?:box|form|signup)|widget[_-]area)(?!\S)",
    re.I,
)
#: Tags that count as main text only if they hold an article.
STRICT_TAGS = ASIDE_TAGS - {"form"} | {"header"}
ARTICLE = re.compile(r"(?:^|/)(?:article|main)\b")
#: A text slot in a stream.
SLOT = "#"
#: Longest group of slots that is told to repeat; longer ones are written out.
GROUP = 64
#: How surely a text belongs to the template of its host: half of few pages repeat it, half of enough pages, nearly all of enough pages.
MAYBE, OFTEN, ALWAYS = 1, 2, 3
ENOUGH_PAGES = 4
#: Streams of a host are dealt into so many shares, which are aligned first.
SHARES = 256


class Block(NamedTuple):
    """A block of text, the path of containers around it, and the numbers of the aside ones, which start with ``!``."""

    path: str
    text: str
    asides: tuple[int, ...]


def read_page(page: str) -> Iterator[Block]:
    """Blocks of text in order; aside containers are numbered as they open."""
    path, text, at = [], [], 0
    asides, opened = [], 0

    def block() -> Iterator[Block]:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield Block("/".join(path), found, tuple(asides))

    for tag in _MARKUP.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from block()
        if name not in CONTAINERS:
            continue
        if not tag[2]:
            names = " ".join(filter(None, (x for each in _NAMES.findall(tag[4]) for x in each)))
            inside = any(ARTICLE.search(x) for x in path)
            aside = name in ASIDE_TAGS or bool(ASIDE_NAMES.search(names)) or (name == "header" and not inside)
            aside = aside and name not in ("body", "main", "article")
            path.append("!" * aside + name)
            if aside:
                opened += 1
                asides.append(opened)
        elif any(x.lstrip("!") == name for x in path):
            last = ""
            while last.lstrip("!") != name:
                last = path.pop()
                if last[0] == "!":
                    asides.pop()
    text.append(page[at:])
    yield from block()


def fold(stream: list[str]) -> list[str]:
    """The stream with runs that follow themselves written once, as a group with ``+``."""
    return _fold(stream)[0]


def _fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """The folded stream, and the place in it of each item."""
    plain: list[str] = []
    repeated: list[bool] = []
    places: list[int] = []
    for item in stream:
        places.append(len(plain))
        plain.append(item)
        repeated.append(False)
        for size in range(1, min(GROUP, len(plain) // 2) + 1):
            if item == plain[-1 - size] and plain[-size:] == plain[-2 * size : -size]:
                cut, i = len(plain) - size, len(places) - 1
                while i >= 0 and places[i] >= cut:
                    places[i] -= size
                    i -= 1
                del plain[-size:]
                repeated[-2 * size :] = [True] * size
                break
    return [x + "+" * again for x, again in zip(plain, repeated, strict=True)], places


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that also accepts ``stream``: what only one of the two has becomes optional (``?``).

    ``stream`` may be a wrapper itself, so that parts of a host can be aligned first.
    """
    plain = [[x.rstrip("+?") for x in each] for each in (wrapper, stream)]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *plain, autojunk=False).get_opcodes():
        if kind == "equal":
            marks = ["".join(m for m in "+?" if m in x + y) for x, y in zip(wrapper[a:b], stream[c:d], strict=True)]
            out += [x + y for x, y in zip(plain[0][a:b], marks, strict=True)]
        else:
            out += [x.rstrip("?") + "?" for x in wrapper[a:b] + stream[c:d]]
    return out


@lru_cache(maxsize=256)
def _plain(wrapper: str) -> list[str]:
    return [x.rstrip("+?") for x in wrapper.split()]


def match(wrapper: str, blocks: list[Block]) -> list[int]:
    """The slot of the wrapper in which each block of a page stands.

    The page must be one of those the wrapper was inferred from: all its slots
    then stand in the wrapper in order.
    """
    stream, places = _fold([x.path + SLOT for x in blocks])
    slots, at = [], -1
    for item in stream:
        at = _plain(wrapper).index(item.rstrip("+"), at + 1)
        slots.append(at)
    return [slots[x] for x in places]


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def slot_texts(wrapper: str, blocks: list[Block]) -> list[tuple[int, int]]:
    """For each block its slot, and a number that stands for its text in this slot."""
    return [(slot, _number(f"{slot} {x.text}")) for slot, x in zip(match(wrapper, blocks), blocks, strict=True)]


def host_of(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and its ``wrapper``.

    Pages of equal structure count once. The streams of a host are dealt into
    shares that are aligned first, so the last step for a host with a third of
    all pages takes one wrapper from each share. Shares depend on the streams
    alone, so a wrapper does not depend on how the pages are stored.
    """

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [" ".join(fold([block.path + SLOT for block in read_page(x or "")])) for x in batch["page"]]
            yield pd.DataFrame({"host": batch["host"], "stream": found}).drop_duplicates()

    def align_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(x["host"], x["share"], x["stream"], strict=True) for x in batches)
        for (host, _), share in groupby(rows, itemgetter(0, 1)):
            yield pd.DataFrame({"host": [host], "stream": [" ".join(reduce(align, (x.split() for *_, x in share)))]})

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(align, map(str.split, sorted(rows["stream"], key=lambda x: (len(x), x))))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [" ".join(wrapper)]})

    read = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).mapInPandas(streams, "host string, stream string")
    dealt = read.distinct().withColumn("share", F.pmod(F.xxhash64("stream"), F.lit(SHARES))).repartition("host", "share")
    shares = dealt.sortWithinPartitions("host", "share", F.length("stream"), "stream").mapInPandas(align_share, read.schema)
    return shares.groupBy("host").applyInPandas(infer, "host string, wrapper string")


def template_texts(pages: DataFrame, wrappers: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and ``template``: the numbers of texts that at least half of the pages with their slot repeat, and how surely.

    Pages of equal text count once. As half of the pages must hold a text, a
    host has few of them, however many pages it has.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "page"):
                rows = []
                for host, text, wrapper in zip(*(piece.column(c).to_pylist() for c in ("host", "page", "wrapper")), strict=True):
                    found = slot_texts(wrapper, list(read_page(text or "")))
                    whole = _number(repr(found))
                    rows += [(host, slot, number, whole) for slot, number in set(found)]
                    rows += [(host, slot, None, whole) for slot in {slot for slot, _ in found}]
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "slot", "text", "whole"])

    own = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).join(wrappers, "host")
    seen = own.mapInArrow(read, "host string, slot int, text long, whole long")
    counts = checkpointed(seen.groupBy("host", "slot", "text").agg(F.count_distinct("whole").alias("n")).where("n > 1"))
    slots = counts.where("text IS NULL").select("host", "slot", F.col("n").alias("pages"))
    fixed = counts.where("text IS NOT NULL").join(slots, ["host", "slot"]).where("2 * n >= pages")
    sure = F.when(F.col("pages") < ENOUGH_PAGES, MAYBE).when(10 * F.col("n") < 9 * F.col("pages"), OFTEN).otherwise(ALWAYS)
    return fixed.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("text", sure))).alias("template"))


def main_text(page: str, wrapper: str, template: dict[int, int]) -> str:
    """Blocks of the page that are its content, one a line.

    That is what varies in its article, or on the page if it has none, or if its
    articles only repeat and more text varies around them. In an article a text
    is taken for template only if nearly all pages repeat it, and on a host with
    few pages only if it stands in an aside container. Aside containers are left
    out, but one around most of the varying text is not aside when no article
    stands outside it.
    """
    blocks = list(read_page(page))
    inside = [bool(ARTICLE.search(x.path)) for x in blocks]

    def varies(block: Block, number: int, article: bool) -> bool:
        sure = template.get(number, 0)
        return sure < (ALWAYS if article else MAYBE if block.asides else OFTEN)

    slots = slot_texts(wrapper, blocks)
    varying = [len(x.text) * varies(x, number, article) for x, (_, number), article in zip(blocks, slots, inside, strict=True)]
    if not any(varying):
        varying = [len(x.text) for x in blocks]
    held, strict = Counter(), {}
    for block, size, article in zip(blocks, varying, inside, strict=True):
        names = [x[1:] for x in block.path.split("/") if x[:1] == "!"]
        for number, name in zip(block.asides, names, strict=True):
            held[number] += size
            strict[number] = strict.get(number, True) and not article and name in STRICT_TAGS
    opened: set[int] = set()
    for number in sorted(held):
        if any(article and opened.issuperset(x.asides) for x, article in zip(blocks, inside, strict=True)):
            break
        if 2 * held[number] > sum(varying) and not strict[number]:
            opened.add(number)
    free = [(x.text, size, article) for x, size, article in zip(blocks, varying, inside, strict=True) if opened.issuperset(x.asides)]
    article, around = [x for x in free if x[2]], [x for x in free if not x[2] and x[1]]
    main = [x for x in article if x[1]] or article
    if not main or (not main[0][1] and sum(size for _, size, _ in around) > sum(len(text) for text, *_ in main)):
        main = around or free
    return "\n".join(text for text, *_ in main)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds. A null or empty page has an
    empty text. Pages without a host are taken as one host's. Input columns
    named like a new one are replaced. The wrappers and template texts, one
    small row for each host, are written to the shared folder, so that Spark
    knows their size when it chooses how to join them.
    """
    spark, path = pages.sparkSession, run_dir(pages.sparkSession, "wrappers")
    infer_wrappers(pages, url, page).write.parquet(f"{path}/inferred")
    inferred = spark.read.parquet(f"{path}/inferred")
    inferred.join(template_texts(pages, inferred, url, page), "host", "left").write.parquet(f"{path}/matched")
    wrappers = spark.read.parquet(f"{path}/matched").toDF("_host", "_wrapper", "_template")
    own = pages.drop("text", "n_chars")
    kept = own.columns
    joined = own.withColumn("_host", host_of(url)).join(wrappers, "_host", "left").drop("_host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, page):
                rows = zip(*(piece.column(c).to_pylist() for c in (page, "_wrapper", "_template")), strict=True)
                texts = [main_text(x or "", wrapper, dict(template or ())) for x, wrapper, template in rows]
                columns = [piece.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=names)

    names = [*kept, "text", "n_chars"]
    schema = own.withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
