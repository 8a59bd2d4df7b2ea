"""The main text of web pages, with wrappers induced from pages of the same host.

A wrapper is the element tree that the pages of a host have in common. It comes from a few pages:
their trees are aligned by simple tree matching, which pairs the children of matched elements in
order so that most elements, and most equal texts, are paired. Every page is then aligned with
its host's wrapper, which tells the place of each line of text. A line that recurs at one place with
different stories is the host's template and left out; what only copies of one story share is not.
``article`` and ``main`` elements are a hint: they are taken for the whole text if they hold much of
what is left, and inside them only a line that nearly every story has at one place is template, so a
heading that some articles share stays. Parts that are never main text by their element or class are
left out as well.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.llm.words import slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without main text, and words in a class, id or role that say the same of others.
LEFT_OUT = frozenset("aside button dialog footer form head header iframe menu nav noscript object "
                     "script select style svg template textarea title".split())
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|"
                   r"disqus|footer|header|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|"
                   r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])")
#: Names that tell what a page has or allows beside this element, such as ``has-sidebar``.
STATES = re.compile(r"(?<!\S)(?:(?:has|with|without|no|is)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)")
HEADER = re.compile(r"(?<![^\s_-])header(?![^\s_-])")
#: Elements that hold the text where there are any. These and the whole page are not judged by class.
STORY = frozenset(("article", "main"))
#: A start tag that ends open elements of these kinds, as HTML allows their end tags to be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Elements nested deeper than this become siblings.
DEEPEST = 200
#: A wrapper tells so many children of an element apart; further ones count as one place.
WIDEST = 100
#: The part of a page's text that article and main elements hold at least where they are the story.
STORY_SHARE = 1 / 3
#: A line is template if this part of a host's pages has it, and this part of its stories, two at least.
TEMPLATE_SHARE = 0.1
#: Inside articles a line is template only if this part of so many stories or more has it.
CONSTANT_SHARE, CONSTANT_STORIES = 0.8, 5
#: Pages that differ in less than this part of their text from what recurs can be copies of one story.
OWN_SHARE = 1 / 4


class Node:
    """An element: its name, whether it is never main text, and its texts and elements in order.
    ``lines`` fills in the checksums of its own lines and the block elements below it."""

    __slots__ = ("tag", "skip", "parts", "texts", "children")

    def __init__(self, tag: str, skip: bool = False):
        self.tag, self.skip, self.parts, self.texts, self.children = tag, skip, [], [], []

    def elements(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("html")]

    def handle_starttag(self, tag, attrs):
        marks = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        closed = CLOSES.get(tag) or (() if tag in INLINE else {"p"})
        if self.open[-1].tag in closed:
            self.open.pop()
        elif "p" in closed:  # an open paragraph ends with the inline elements inside it
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == "p":
                    del self.open[k:]
                    break
                if self.open[k].tag not in INLINE:
                    break
        in_story = any(n.tag in STORY for n in self.open)
        skip = tag in LEFT_OUT and not (tag == "header" and in_story)
        if marks and not skip and tag not in STORY and tag not in ("html", "body"):
            marks = STATES.sub(" ", marks)
            skip = bool(MARKS.search(HEADER.sub(" ", marks) if in_story else marks))
        node = Node(tag, skip)
        if len(self.open) > DEEPEST:
            self.open.pop()
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The element tree of a page. Broken and cut-off markup gives a tree as well."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def lines(root: Node) -> list[tuple[Node, bool, str]]:
    """Each line of text, with its block element and whether that is in an article or main."""
    pieces: list[tuple[Node, bool, list[str]]] = [(root, False, [])]

    def read(node: Node, block: Node, story: bool) -> None:
        for part in node.parts:
            if isinstance(part, str):
                pieces[-1][2].append(part)
            elif part.tag == "br":
                pieces[-1][2].append(" ")
            elif part.skip:
                continue
            elif part.tag in INLINE:
                read(part, block, story)
            else:
                inside = story or part.tag in STORY
                block.children.append(part)
                pieces.append((part, inside, []))
                read(part, part, inside)
                pieces.append((block, story, []))

    read(root, root, False)
    out = [(node, story, " ".join("".join(texts).split())) for node, story, texts in pieces]
    out = [line for line in out if line[2]]
    for node, _, text in out:
        node.texts.append(crc32(text.encode()))
    return out


def _best(a: list, b: list[Node], known: dict) -> list[list[int]]:
    best = [[0] * (len(b) + 1)]
    for x in a:
        above, row = best[-1], [0]
        for j, y in enumerate(b):
            most = above[j + 1] if above[j + 1] > row[j] else row[j]
            if x[0] == y.tag:
                pair = above[j] + _matches(x, y, known)
                most = pair if pair > most else most
            row.append(most)
        best.append(row)
    return best


def _matches(wrapper: list, node: Node, known: dict) -> int:
    """Matched elements and equal texts of two trees with equal roots, these included."""
    pair = id(wrapper), id(node)
    if pair not in known:
        same = 1 if wrapper[1] and any(t in wrapper[1] for t in node.texts) else 0
        below = _best(wrapper[2], node.children, known)[-1][-1] if wrapper[2] and node.children else 0
        known[pair] = 1 + same + below
    return known[pair]


def align(a: list, b: list[Node], known: dict) -> dict[int, int]:
    """For elements of ``b`` their partners in ``a``, parts of a wrapper, in order and with the
    greatest sum of matches. ``known`` keeps the matches of pairs."""
    if not a or not b:
        return {}
    best, pairs, i, j = _best(a, b, known), {}, len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[j] = i
    return pairs


def _tree(node: Node) -> list:
    """A page as a wrapper: ``[tag, checksums of its lines, children]``."""
    return [node.tag, list(node.texts), [_tree(n) for n in node.children[:WIDEST]]]


def merge(wrapper: list, node: Node, known: dict) -> None:
    """Add to ``wrapper`` what only ``node`` has, in its place."""
    pairs = align(wrapper[2], node.children, known)
    room, children, at = WIDEST - len(wrapper[2]), [], 0
    for j, child in enumerate(node.children):
        if j in pairs:
            merge(wrapper[2][pairs[j]], child, known)
            children += wrapper[2][at:pairs[j] + 1]
            at = pairs[j] + 1
        elif room > 0:
            children.append(_tree(child))
            room -= 1
    wrapper[1] += node.texts
    wrapper[2] = children + wrapper[2][at:]


def induce(pages: list[str]) -> list:
    """The wrapper of a host from some of its pages; equal pages count once."""
    wrapper = ["html", [], []]
    for page in dict.fromkeys(pages):
        root = parse(page)
        lines(root)
        merge(wrapper, root, {})
    return wrapper


def placed_lines(html: str | None, wrapper: list | None) -> list[tuple[str, bool, str, bool]]:
    """Each line of a page: its place in the wrapper, whether it is in an article or main, its
    text, and whether several of the pages that the wrapper comes from have it there."""
    if not html:
        return []
    root, known, places = parse(html), {}, {}
    found = lines(root)

    def place(part: list, node: Node, at: str) -> None:
        places[id(node)] = at, part[1]
        pairs = align(part[2], node.children, known)
        for j, child in enumerate(node.children):
            if j in pairs:
                place(part[2][pairs[j]], child, f"{at}/{pairs[j]}")
            else:
                place(["", [], []], child, f"{at}/{child.tag}")

    place(wrapper or ["html", [], []], root, "")
    return [(places[id(node)][0], story, text, places[id(node)][1].count(crc32(text.encode())) > 1)
            for node, story, text in found]


def main_text(html: str | None, wrapper: list | None = None) -> str:
    """The main text of one page, one line for each block, without the lines that several of the
    pages behind ``wrapper`` share."""
    left = [(story, text) for _, story, text, shared in placed_lines(html, wrapper) if not shared]
    story = [text for inside, text in left if inside]
    whole = sum(map(len, story)) >= STORY_SHARE * sum(len(text) for _, text in left)
    return "\n".join(story if whole else [text for _, text in left])


def host(url) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z]+:)?//([^/?#:]+)", 1))


def host_wrappers(pages: DataFrame, sample: int = 6) -> DataFrame:
    """``host, wrapper`` from at most ``sample`` pages of each host, chosen by hash."""
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    some = (pages.where("html is not null").select(host(F.col("url")).alias("host"), "page_id", "html")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"host": b.column("host"), "wrapper": [
                json.dumps(induce(pages)) for pages in b.column("pages").to_pylist()]})

    return kept_step(some.groupBy("host").agg(F.collect_list("html").alias("pages"))
                     .mapInArrow(run, "host string, wrapper string"), "wrappers")


def _lines_of_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host`` and, for the lines of each page, arrays of ``lines``, their
    ``sizes``, whether they are ``inside`` an article, ``keys`` of their place and text, and ``texts``,
    keys of their text alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for part in (p for b in batches for p in slices(b, "html")):
            found = []
            for html, wrapper in zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist()):
                if wrapper and wrapper not in known:
                    if len(known) > 100:
                        known.clear()
                    known[wrapper] = json.loads(wrapper)
                found.append(placed_lines(html, known.get(wrapper)))
            column = lambda k, kind: pa.array([[line[k] for line in page] for page in found], pa.list_(kind))
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c) for c in ("page_id", "url", "host")}, "places": column(0, pa.string()),
                "inside": column(1, pa.bool_()), "lines": column(2, pa.string())})

    placed = (pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
              .join(host_wrappers(pages), "host", "left")
              .select(F.col("page_id").cast("bigint"), "url", "host", "html", "wrapper")
              .mapInArrow(run, "page_id long, url string, host string, places array<string>, "
                               "inside array<boolean>, lines array<string>"))
    return kept_step(placed.select(
        "page_id", "url", "host", "inside", "lines", F.transform("lines", F.length).alias("sizes"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("texts"),
        F.zip_with("places", "lines", lambda place, line: F.xxhash64(place, line)).alias("keys")), "page-lines")


def _recurring(found: DataFrame, totals: DataFrame, name: str) -> DataFrame:
    """``host`` and an array ``name`` of the keys that recur in ``found`` (``host, key, n``), given
    the ``total`` of each host. An array has few keys for each line of a page, whatever the host."""
    return kept_step(found.where("n > 1").join(totals, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("total"))
                     .groupBy("host").agg(F.collect_list("key").alias(name)), name)


def _size(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("bigint"), lambda total, line: total + line["sizes"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template, constant``: keys of the lines that recur over all pages of a host in different
    stories, and of those that nearly all of its stories have.

    A page's story is known by its longest line that does not recur. Where nearly all of a page
    recurs, as in copies with another date or advert, it is known by its longest line of all.
    """
    keys = pages.select("host", F.explode(F.array_distinct("keys")).alias("key"))
    common = _recurring(keys.groupBy("host", "key").agg(F.count("*").alias("n")),
                        pages.groupBy("host").agg(F.count("*").alias("total")), "common")
    # Hosts without recurring lines have no template.
    known = pages.select("host", "keys", F.arrays_zip("sizes", "texts", "keys").alias("all")).join(common, "host")
    own = F.filter("all", lambda line: ~F.array_contains("common", line["keys"]))
    longest = lambda lines: F.array_max(F.transform(lines, lambda x: F.struct(x["sizes"], x["texts"])))["texts"]
    told = known.withColumn("own", own).select(
        "host", F.array_intersect("keys", "common").alias("keys"),
        F.when(_size(F.col("own")) >= OWN_SHARE * _size(F.col("all")), longest(F.col("own")))
        .otherwise(longest(F.col("all"))).alias("story")).where("story is not null")
    in_stories = told.select("host", "story", F.explode("keys").alias("key")).distinct()
    found = (in_stories.groupBy("host", "key").agg(F.count("*").alias("n")).where("n > 1")
             .join(told.select("host", "story").distinct().groupBy("host").agg(F.count("*").alias("total")), "host"))
    share = F.col("n") / F.col("total")
    constant = (share >= CONSTANT_SHARE) & (F.col("total") >= CONSTANT_STORIES)
    return kept_step(found.where(share >= TEMPLATE_SHARE).groupBy("host").agg(
        F.collect_list("key").alias("template"), F.collect_list(F.when(constant, F.col("key"))).alias("constant")),
        "template")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``). Pages without
    html or without main text have an empty text; pages without a URL count as one host."""
    placed = _lines_of_pages(pages)
    held = lambda keys, line: F.coalesce(F.array_contains(keys, line["keys"]), F.lit(False))
    left = placed.join(host_templates(placed), "host", "left").select("page_id", "url", F.filter(
        F.arrays_zip("keys", "inside", "sizes", "lines"),
        lambda line: ~F.when(line["inside"], held("constant", line)).otherwise(held("template", line))).alias("left"))
    story = left.withColumn("story", F.filter("left", lambda line: line["inside"]))
    whole = _size(F.col("story")) >= STORY_SHARE * _size(F.col("left"))
    return story.select("page_id", "url", F.array_join(
        F.when(whole, F.col("story.lines")).otherwise(F.col("left.lines")), "\n").alias("text"))
