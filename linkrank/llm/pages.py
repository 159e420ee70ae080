"""Main text of web pages, by markup and by comparison with the nearest page.

A page becomes a list of text lines, one for each block element.  Lines inside menus,
headers, footers, adverts, forms and the like are dropped, lines inside an article are
kept.  Lines that the markup does not settle are compared with the page whose URL path
is nearest on the same host: a longest common subsequence aligns both pages, and what
they share is deleted as part of the site's frame.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.cells import written
from linkrank.session import shuffle_partitions

MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<cut>\Z))"
    r"|<(?P<raw>script|style|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|(?P<open>\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|<[a-z][^>]*>",
    re.S | re.I,
)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Class names that say what a page has beside its text, such as has-sidebar, not what an element is.
ABOUT = re.compile(r"(?:^|[_-])(?:has|with|without|no)[_-]", re.I)
#: Elements whose content is no text of the page, if they have an end tag.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("noscript", "template", "svg", "select", "iframe", "title")}
#: Elements that may lack an end tag or have none; they hold no other elements for our purpose.
#: A head ends at the first element that cannot stand in it, and those that can have no text to keep.
LOOSE = set("area base br col dd dt embed head hr img input li link meta option p source td th tr track wbr".split())
MAIN = {"article", "main"}
FRAME = {"nav", "footer", "aside", "menu", "dialog", "button"}
FRAME_ROLE = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
FRAME_NAMES = (
    "ads? adverts? advertisement banner breadcrumbs? comments? cookies? consent disqus footer masthead menu nav navbar newsletter"
    " notice pagination popup promo related share sharing sidebar social sponsored subscribe toolbar widget"
).replace(" ", "|")
FRAME_NAME = re.compile(FRAME_NAMES, re.I)
FRAME_PART = re.compile(rf"(?:^|[_-])(?:{FRAME_NAMES})(?:$|[_-])", re.I)


class Line(NamedTuple):
    text: str
    main: bool


def _length(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def page_lines(html: str) -> list[Line]:
    """Text lines of a page outside its frame, in order, with white space made single.

    A form, or an element whose class only sounds like a frame, may be wrapped around the
    whole page.  If the articles in such wrappers are longer than all other text, they are it.
    """
    lines, wrapped, held, open_tags, at = [], [], [], [], 0
    count = dict.fromkeys(("main", "frame", "wrapper", "inner"), 0)
    names = Counter()  # elements that are open
    unclosed = set()  # hidden elements without a further end tag
    last = html.rfind(">") + 1  # no tag ends beyond it

    def end_line() -> None:
        text = " ".join(unescape("".join(held)).split())
        if text and not count["wrapper"] and not count["inner"]:
            lines.append(Line(text, count["main"] > 0))
        elif text and count["main"] and not count["inner"]:
            wrapped.append(Line(text, True))
        held.clear()

    while tag := MARKUP.search(html, at, last):
        if not count["frame"]:
            held.append(html[at : tag.start()])
        at = tag.end()
        if tag["cut"] is not None or tag["open"] is not None:
            at = len(html)
            break
        name = (tag["name"] or "").lower()
        if name in HIDDEN and not tag["end"]:
            end = None if name in unclosed else HIDDEN[name].search(html, at)
            if end:
                at = end.end()
            else:
                unclosed.add(name)
            continue
        if name == "br":
            held.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        end_line()
        if name in LOOSE:
            continue
        if not tag["end"]:
            kind = "main" if name in MAIN else _frame_kind(name, tag["attributes"], count["main"] > 0)
            if not tag["attributes"].endswith("/"):
                open_tags.append((name, kind))
                names[name] += 1
                if kind:
                    count[kind] += 1
        elif names[name]:
            while open_tags:
                closed, kind = open_tags.pop()
                names[closed] -= 1
                if kind:
                    count[kind] -= 1
                if closed == name:
                    break
    if not count["frame"]:
        held.append(html[at:].partition("<!--")[0])
    end_line()
    return wrapped if _length(wrapped) > _length(lines) else lines


def _frame_kind(name: str, attributes: str, in_article: bool) -> str:
    """``frame`` for a part of the site's frame, ``wrapper`` (in an article ``inner``) for what may be one."""
    if name in FRAME or name == "header" and not in_article:
        return "frame"
    found = "form" if name == "form" else ""
    for key, *value in ATTRIBUTE.findall(attributes):
        value = "".join(value)
        if key.lower() == "role":
            if value.lower() in FRAME_ROLE:
                return "frame"
        elif name not in ("html", "body"):
            for word in value.split():
                if FRAME_NAME.fullmatch(word):
                    return "frame"
                if FRAME_PART.search(word) and not ABOUT.search(word):
                    found = word
    return found and ("inner" if in_article else "wrapper")


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    begin = 0
    while begin < min(len(a), len(b)) and a[begin] == b[begin]:
        begin += 1
    end = 0
    while end < min(len(a), len(b)) - begin and a[-1 - end] == b[-1 - end]:
        end += 1
    where = defaultdict(list)
    for j in range(len(b) - end - 1, begin - 1, -1):
        where[b[j]].append(j)
    tails, chains = [], []  # the smallest last place in b of a subsequence of each length, and its links
    for i in range(begin, len(a) - end):
        for j in where.get(a[i], ()):
            k = bisect_left(tails, j)
            chain = (i, chains[k - 1] if k else None)
            tails[k : k + 1], chains[k : k + 1] = [j], [chain]
    found = {*range(begin), *range(len(a) - end, len(a))}
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[Line], others: list[list[Line]]) -> str:
    """The article of a page, or else its lines that the nearest differing page lacks."""
    own = [line.text for line in lines]
    other = next((x for x in ([line.text for line in o] for o in others) if x != own), [])
    shared = shared_lines(own, other)
    article = any(line.main for line in lines)
    return " ".join(line.text for i, line in enumerate(lines) if (line.main if article else i not in shared))


def _place(url: str) -> tuple[Column, Column]:
    """Host and path of a URL, without query, fragment, last slash or file ending."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_replace(path, r"(?:\.html?|/)+$", ""), F.lit(""))


def _common(a: str, b: str) -> int:
    """Path parts that two URLs have in common from the start, then characters."""
    a, b = a.split("/"), b.split("/")
    parts = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = [next((i for i, (x, y) in enumerate(zip(p, q)) if x != y), min(len(p), len(q))) for p, q in zip(a[parts:], b[parts:])]
    return parts * 1000 + min(rest[0] if rest else 0, 999)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    Pages are dealt in the order of host and path to ranges of about equal size, split
    inside large hosts; each range also gets the nearest pages outside it that differ from
    the ones at its edges.  A null html is an empty page, a null url belongs to the host
    without a name.  Pages in a row with equal lines count as one, so each of them meets the
    nearest page that differs.  Repeated rows are kept; other columns are ignored.  A page
    alone on its host, or among copies only, keeps all lines outside its frame.
    """
    spark = pages.sparkSession
    host, path = _place("url")
    key = F.struct(host.alias("host"), path.alias("path"), F.col("page_id"))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), key.alias("key"))
    ranges = 4 * shuffle_partitions(spark)
    # the cuts decide only where work is split, so a sample of the keys is enough
    sample = rows.select("key").orderBy(F.xxhash64("key")).limit(20 * ranges).distinct().orderBy("key").collect()
    cuts = [r.key for r in sample[20::20]]
    rows = rows.withColumn("range", _range_of(F.col("key"), cuts))
    guests = _edge_guests(rows)
    kind = "key struct<host:string,path:string,page_id:bigint>, guest_of int"
    guests = spark.createDataFrame(guests, kind).groupBy("key").agg(F.collect_set("guest_of").alias("guest_of"))
    guests = guests.select(F.struct("key.host", "key.path", F.coalesce("key.page_id", F.lit(-(2**63))).alias("id")).alias("k"), "guest_of")
    safe = F.struct("key.host", "key.path", F.coalesce("key.page_id", F.lit(-(2**63))).alias("id"))
    rows = rows.withColumn("k", safe).join(F.broadcast(guests), "k", "left")
    away = F.transform(F.coalesce("guest_of", F.array().cast("array<int>")), lambda r: F.struct(r.alias("range"), F.lit(True).alias("guest")))
    places = F.concat(F.array(F.struct("range", F.lit(False).alias("guest"))), away)
    rows = rows.select(F.explode(places).alias("at"), "key.host", "key.path", "page_id", "url", "html")
    rows = rows.select("at.range", "at.guest", "host", "path", "page_id", "url", "html")
    order = ["range", "host", "path", "page_id", "guest", "url", "html"]
    dealt = rows.repartition(shuffle_partitions(spark), "range").sortWithinPartitions(*order)
    return dealt.mapInPandas(_with_neighbours, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))


def _edge_guests(rows: DataFrame) -> list[tuple]:
    """Keys of pages that a range needs from others, each with the number of that range.

    They are the last page before the range that differs from its first one, and the
    first page after it that differs from its last one.
    """

    def look(hosts: pd.Series, pages: pd.Series) -> pd.Series:
        texts = (repr((host, [line.text for line in page_lines(html)])) for host, html in zip(hosts, pages))
        return pd.Series([int.from_bytes(blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) for x in texts])

    looks = written(rows.select("range", "key", F.pandas_udf(look, "bigint")("key.host", "html").alias("look")))
    ends = looks.groupBy("range").agg(F.min(F.struct("key", "look")).alias("low"), F.max(F.struct("key", "look")).alias("high"))
    inner = looks.join(F.broadcast(ends), "range").groupBy("range", "low", "high")
    second, last_but_one = (F.when(F.col("look") != F.col(f"{end}.look"), F.col("key")) for end in ("low", "high"))
    inner = inner.agg(F.min(second).alias("second"), F.max(last_but_one).alias("last_but_one"))
    edges = sorted(inner.collect(), key=lambda e: e.range)
    guests = []
    for order, near, far, next_one in ((edges, "high", "low", "last_but_one"), (edges[::-1], "low", "high", "second")):
        before = found = None  # the range before in this order, and what the one before that offers to it
        for edge in order:
            if before:
                if before[near].look != edge[far].look:
                    found = before[near].key
                elif before[next_one]:
                    found = before[next_one]
                if found:
                    guests.append((tuple(found), edge.range))
            before = edge
    return guests


def _range_of(key: Column, cuts: list) -> Column:
    """How many cuts are not above the key, by a search in two levels."""
    def text(k):
        return F.struct(F.lit(k.host).alias("host"), F.lit(k.path).alias("path"), F.lit(k.page_id).cast("bigint").alias("page_id"))

    if not cuts:
        return F.lit(0)
    step = max(1, round(len(cuts) ** 0.5))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    found = F.lit(0)
    for i, group in enumerate(groups):
        inside = F.size(F.filter(F.array(*map(text, group)), lambda c: c <= key))
        found = F.when(key >= text(group[0]), i * step + inside).otherwise(found)
    return found


def _with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each page the nearest pages before and after it in its range that differ, nearest path first."""
    before, run, lines = None, [], []  # a page with its lines; the pages in a row that have these lines

    def results(after: tuple | None) -> Iterator[tuple]:
        texts = {}
        for page in run:
            if page["guest"]:
                continue
            near = [n for n in (before, after) if n and n[0]["range"] == page["range"] and n[0]["host"] == page["host"]]
            near.sort(key=lambda n: -_common(n[0]["path"], page["path"]))
            case = id(page["lines"]), id(near[0]) if near else None
            if case not in texts:
                texts[case] = main_text(page["lines"], [n[1] for n in near])
            yield None if pd.isna(page["page_id"]) else int(page["page_id"]), page["url"], texts[case]

    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            own = page_lines(row.pop("html"))
            if run and (run[-1]["range"], run[-1]["host"]) == (row["range"], row["host"]) and [x.text for x in lines] == [x.text for x in own]:
                run.append(row | {"lines": lines if own == lines else own})
                continue
            out += results((row, own))
            before, run, lines = (run[-1], lines) if run else None, [row | {"lines": own}], own
        yield pd.DataFrame(out, columns=["page_id", "url", "text"])
    yield pd.DataFrame(results(None), columns=["page_id", "url", "text"])
