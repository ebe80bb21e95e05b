"""The main text of web pages, found by comparing neighbours of a site.

Pages of one host share menus, notices and footers word for word.  The pages of
a host are put in the order of their URL paths, and each is compared with the
nearest on either side that is not a copy of it.  The lines of both are aligned
by their longest common subsequence, and shared lines are deleted.  Stories of a site can
share a sentence, too, so lines of a marked article only go from its start or end, and only
labels: lines that do not close like a sentence and that all neighbours have.  Pages are copies if their articles, or else all their lines outside
marked boilerplate, are the same; a neighbour that holds all the text of a page
counts as a copy too.  Markup only decides about lines that no neighbour shares:
those in elements that by their name or class are not part of the text go, unless most of
the page stands in such a class.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by newlines in page order.  Null, empty and unparsable
pages, and pages without text, give the empty text.  A page without a neighbour, or without a
host in its URL, loses nothing to the comparison.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import saved

_HIDDEN = "script|style|title|noscript|template|svg|textarea|select|iframe|object|math"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_OUTSIDE = frozenset("nav footer aside form menu dialog button".split())
_ASIDE = ("nav", "footer", "aside", "menu", "dialog")
#: A class, id or role that has one of these words, alone or with others joined by hyphens.
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?(?:\w+-)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?=[\s\"'>-]|\Z)", re.I)
#: Elements that may be left open, with those whose start ends them; None stands for any block.
_ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

PAGE, ARTICLE, BOILERPLATE = 0, 1, 2
_SENTENCE = r"[.!?\x{2026}\x{3002}\x{FF01}\x{FF1F}]\P{L}*$"


def page_lines(page: str) -> list[tuple[str, int]]:
    """The blocks of text of a page, each with where it stands."""
    lines: list[tuple[str, int, tuple[int, ...]]] = []
    parts: list[str] = []
    # Open elements, where their text stands, and the named elements around it.
    stack: list[tuple[str, int, tuple[int, ...]]] = [("", PAGE, ())]
    held: Counter[int] = Counter()  # length of the text in each named element
    count: Counter[str] = Counter()

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, *stack[-1][1:]))
            held.update(dict.fromkeys(stack[-1][2], len(text)))
        parts.clear()

    def close() -> None:
        count[stack.pop()[0]] -= 1

    at = 0
    for found in _TOKEN.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        closes, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if name == "br":
            parts.append(" ")
        named = bool(attributes) and not closes and _NAMED.search(attributes) is not None
        if not name or name in _VOID and name != "hr" or name in _INLINE and not named and not count[name]:
            continue
        end_block()
        if closes:
            if count[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        while (last := stack[-1][0]) in _ENDED_BY and name not in _INLINE and (_ENDED_BY[last] is None or name in _ENDED_BY[last]):
            close()
        if name == "hr":
            continue
        _, place, within = stack[-1]
        if name == "main" or name == "article" and not any(count[x] for x in _ASIDE):
            place, within = ARTICLE, ()
        elif name in _OUTSIDE or name == "header" and place != ARTICLE:
            place = BOILERPLATE
        elif named and name not in ("body", "html", "article"):
            within = (*within, found.start())
        stack.append((name, place, within))
        count[name] += 1
    parts.append(page[at:])
    end_block()
    half = sum(len(text) for text, _, _ in lines) / 2
    return [(text, BOILERPLATE if any(held[k] <= half for k in within) else place) for text, place, within in lines]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    One bit for each place in ``other`` lets a row of the usual table be one
    integer operation."""
    where: dict[int, int] = {}
    for k, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << k
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        row, hits = rows[-1], where.get(line, 0)
        rows.append((row + (row & hits) | row & ~hits) & full)
    found, k = set(), len(other)
    for i in range(len(own), 0, -1):
        # A zero bit marks where the subsequence grows by one.
        zeros = lambda row: k - (row & ((1 << k) - 1)).bit_count()
        if zeros(rows[i]) > zeros(rows[i - 1]):
            found.add(i - 1)
            before = (where[own[i - 1]] & ((1 << k) - 1), zeros(rows[i]))
            while k and not (before[0] >> (k - 1) & 1 and (k - 1) - (rows[i - 1] & ((1 << (k - 1)) - 1)).bit_count() == before[1] - 1):
                k -= 1
            k -= 1
    return found


def keep_lines(places: list[int], sentences: list[bool], own: list[int], others: list[list[int]]) -> list[int]:
    """The lines of the main text, given the lines of the neighbours."""
    kept = [k for k, place in enumerate(places) if place != BOILERPLATE]
    shared = [shared_lines(own, other) for other in others]
    for some in shared:
        kept = [k for k in kept if k not in some or places[k] == ARTICLE] or kept
    # The stretch of the article between its first and last line that is its own.
    told = [k for k in kept if places[k] == ARTICLE and (sentences[k] or not shared or any(k not in some for some in shared))]
    return [k for k in kept if places[k] != ARTICLE or not told or told[0] <= k <= told[-1]]


def _neighbours(pages: DataFrame) -> DataFrame:
    """``host``, ``print`` and ``others``, the codes of the pages before and after
    each page of a host; copies count as one page."""
    first = F.min(F.struct("path", "key", "codes")).alias("first")
    ranges = pages.where("host != ''").groupBy("host", "print").agg(first).select("host", "first.path", "first.key", "print", "first.codes").repartitionByRange("host", "path", "key")
    row = F.struct("host", "path", "key", "print", "codes")
    rows = saved(ranges.select(F.spark_partition_id().alias("part"), row.alias("row")))
    # Each range also gets the last page of the range before it and the first of the next.
    ends = rows.groupBy("part").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    order = Window.orderBy("part")
    ends = ends.select("first", "last", F.lag("part").over(order).alias("before"), F.lead("part").over(order).alias("after"))
    lent = ends.select(F.col("before").alias("part"), F.col("first").alias("row")).union(ends.select("after", "last")).where("part is not null")
    near = Window.partitionBy("part").orderBy("row")
    placed = rows.withColumn("own", F.lit(True)).union(lent.withColumn("own", F.lit(False)))
    placed = placed.select("own", "row", F.array(F.lag("row").over(near), F.lead("row").over(near)).alias("near")).where("own")
    same_host = F.filter("near", lambda other: other["host"] == F.col("row.host"))
    return placed.select("row.host", "row.print", F.transform(same_host, lambda other: other["codes"]).alias("others"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page."""

    @F.arrow_udf("lines array<string>, places array<int>")
    def parse(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in column:
            for k in range(0, len(some), 256):
                found = [page_lines(p or "") for p in some.slice(k, 256).to_pylist()]
                lines = pa.array([[t for t, _ in x] for x in found], pa.list_(pa.string()))
                yield pa.StructArray.from_arrays([lines, pa.array([[w for _, w in x] for x in found], pa.list_(pa.int32()))], ["lines", "places"])

    @F.arrow_udf("array<int>")
    def choose(places: pa.Array, sentences: pa.Array, own: pa.Array, others: pa.Array) -> pa.Array:
        rows = zip(places.to_pylist(), sentences.to_pylist(), own.to_pylist(), others.to_pylist())
        return pa.array([keep_lines(p, s, a, b or []) for p, s, a, b in rows], pa.list_(pa.int32()))

    address = F.lower(F.coalesce(F.col(url), F.lit("")))
    host = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_replace(F.regexp_replace(address, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*", ""), r"[?#].*$", "")
    placed = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host.alias("host"), path.alias("path"))
    lines = placed.select("key", "url", "host", "path", parse("page").alias("found")).select("*", "found.*").drop("found")
    lines = lines.withColumn("codes", F.transform("lines", lambda line: F.xxhash64(line)))
    wanted = F.when(F.array_contains("places", ARTICLE), ARTICLE).otherwise(PAGE)
    lines = lines.withColumn("wanted", wanted).withColumn("print", F.xxhash64(F.filter("codes", lambda _, k: F.get("places", k) == F.col("wanted")))).drop("wanted")
    sentences = F.transform("lines", lambda line: line.rlike(_SENTENCE))
    chosen = lines.drop("path").join(_neighbours(lines), ["host", "print"], "left").withColumn("chosen", choose("places", sentences, "codes", "others"))
    text = F.array_join(F.transform("chosen", lambda k: F.get("lines", k)), "\n")
    return chosen.select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))
