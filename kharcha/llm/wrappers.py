"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The trees of a few pages are aligned by
simple tree matching; aligned nodes with the same text everywhere belong to the
template, the others are slots.  The smallest node around the text of all
slots is where the host's pages keep their content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import product, takewhile

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.components import stored

#: Pages of a host that are aligned; text must be the same in so many different pages to be template.
PAGES, LEAST_PAGES = 8, 4
#: Share of the slots' text in an article or main element that bounds the content.
MOST_TEXT = 0.9
#: Elements nested deeper are put beside each other.
DEEPEST = 60

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: Elements that leave the head open.
IN_HEAD = set("base link meta noscript object script style template title".split())
#: Elements that are never furniture by role or name.
MAIN_PARTS = {"html", "body", "article", "main"}
#: Elements, roles and names of page furniture.
FURNITURE = set(
    "aside button dialog footer head iframe menu nav noscript object option script select style svg template textarea title".split()
)
ROLES = {"banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search", "alert"}
NAME = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe)"
)
NAMES = re.compile(rf"(?:^|[\s_-]){NAME}(?:$|[\s_-])", re.IGNORECASE)
#: Inside an article, only a class or id that is such a name as a whole counts, as others tell what the text is about.
WHOLE_NAMES = re.compile(rf"(?:^|\s){NAME}(?:$|\s)", re.IGNORECASE)
#: Elements whose ids are often made from their text.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}


class Node:
    __slots__ = ("tag", "label", "path", "furniture", "doubtful", "number", "above", "size", "within", "shape", "nodes", "text")

    def __init__(self, tag: str, label: str, path: str, furniture: bool, doubtful: bool = False, number: int = 0, above: int = 0):
        self.tag, self.label, self.path, self.furniture = tag, label, path, furniture
        # A doubtful node looks like furniture, but may turn out to enclose the content.
        self.doubtful, self.number, self.above, self.size = doubtful, number, above, 0
        self.within, self.shape = tag in ("article", "main"), -1
        self.nodes: list[Node] = []
        self.text = ""


class Page(HTMLParser):
    """The tree of a page's block elements, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", "", False)
        self.open, self.made = [self.root], [self.root]
        self.blocks: list[tuple[Node, str]] = []
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_furniture()

    def end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append((self.open[-1], text))
                self.open[-1].size += len(text)
            self.words = []

    def drop_furniture(self) -> None:
        """Settle which doubtful nodes are furniture, and leave only the text outside of it.

        A node that encloses the first article or main element isn't, nor one
        with most of the article's text, or of the page's if it has no article.
        """
        made = self.made
        for node in reversed(made[1:]):
            made[node.above].size += node.size
        first = {tag: next((n for n in made if n.tag == tag and n.size and not n.doubtful), None) for tag in ("main", "article")}
        around = set()
        for node in filter(None, first.values()):
            while node.number:
                around.add(node.number)
                node = made[node.above]
        core = first["article"] or first["main"] or self.root
        inside = {core.number}
        for node in made[1:]:
            if node.above in inside:
                inside.add(node.number)
            encloses = node.number in around or (node.number in inside and 2 * node.size > core.size)
            looks = node.doubtful and node.tag not in MAIN_PARTS and not encloses
            node.furniture = node.furniture or made[node.above].furniture or looks
        self.blocks = [(n, t) for n, t in self.blocks if not n.furniture]
        for node, text in self.blocks:
            node.text += " " + text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self.leave({"head"}, set())
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            else:
                self.words += " " if tag == "br" else ""
            return
        names = dict(attrs)
        within = self.open[-1].within
        name = f"{names.get('class') or ''} {'' if within and tag in TITLED else names.get('id') or ''}".strip()
        named = bool(name and (WHOLE_NAMES if within else NAMES).search(name))
        if tag not in BLOCKS and tag not in FURNITURE and not named:
            return
        self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.leave({"p"}, BLOCKS - {"p"})
        if tag in ENDED_BY:
            self.leave(ENDED_BY[tag], {"ul", "ol", "dl", "table"})
        above = self.open[-1]
        furniture = (
            above.furniture
            or tag in FURNITURE
            or (tag == "header" and not within)
            or "hidden" in names
        )
        doubtful = tag == "form" or (names.get("role") or "").lower() in ROLES or named
        label = f"{tag}.{(names.get('class') or '').split(' ')[0]}"
        path = f"{above.path}/{label}" if len(self.open) < DEEPEST else above.path
        node = Node(tag, label, path, furniture, doubtful, len(self.made), above.number)
        node.within |= within
        self.made.append(node)
        self.open[min(len(self.open), DEEPEST) - 1].nodes.append(node)
        self.open.append(node)

    def leave(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost of ``tags``, unless one of ``stop`` lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or any(n.tag == tag for n in self.open[-3:]):
            self.end_block()
            self.leave({tag}, {"article", "main"} if tag not in ("html", "body", "article", "main", "div", "section") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.leave({"head"}, set())
        if not self.open[-1].furniture:
            self.words.append(data)


class TreeMatching:
    """Simple tree matching: aligns the most nodes of two trees that can be aligned in order and level.

    Trees of one shape match alike, so each two shapes are compared once.
    Memory grows with the number of nodes, however many lie side by side.
    """

    def __init__(self) -> None:
        self.number: dict[tuple[str, tuple[int, ...]], int] = {}
        self.label: list[str] = []
        self.below: list[np.ndarray] = []
        self.size: list[int] = []
        self.known: dict[tuple[int, int], int] = {}

    def shape(self, node: Node) -> int:
        """The number of the node's shape: its label and the shapes below it."""
        if node.shape < 0:
            below = tuple(self.shape(n) for n in node.nodes)
            node.shape = self.number.setdefault((node.label, below), len(self.label))
            if node.shape == len(self.label):
                self.label.append(node.label)
                self.below.append(np.array(below, np.int64))
                self.size.append(1 + sum(self.size[s] for s in below))
        return node.shape

    def most(self, a: int, b: int) -> int:
        """How many nodes of two shapes can be aligned."""
        if a == b:
            return self.size[a]
        if self.label[a] != self.label[b]:
            return 0
        if (a, b) not in self.known:
            left, right = sorted((self.below[a], self.below[b]), key=len)
            self.known[a, b] = self.known[b, a] = 1 + int(self.upto(left, right)[-1])
        return self.known[a, b]

    def upto(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many nodes of neighbours ``left`` can be aligned with those of the first 0, 1, 2, ... of ``right``."""
        kinds, kind = np.unique(right, return_inverse=True)
        gain = {a: np.array([self.most(a, b) for b in kinds.tolist()], np.int32) for a in np.unique(left).tolist()}
        if max((int(g.max(initial=0)) for g in gain.values()), default=0) < 2:
            # Leaves: a bit for each on the right, cleared where one node more can be aligned.
            match = {a: int.from_bytes(np.packbits(g[kind] > 0, bitorder="little").tobytes(), "little") for a, g in gain.items()}
            every = bits = (1 << len(right)) - 1
            for a in left.tolist():
                step = bits & match[a]
                bits = ((bits + step) | (bits - step)) & every
            packed = np.frombuffer(bits.to_bytes(len(right) // 8 + 1, "little"), np.uint8)
            return np.r_[0, np.cumsum(1 - np.unpackbits(packed, count=len(right), bitorder="little").astype(np.int32))]
        best = np.zeros(len(right) + 1, np.int32)
        for a in left.tolist():
            if gain[a].any():
                np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain[a][kind]), out=best[1:])
        return best

    def align(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The aligned nodes of two trees."""
        self.shape(a), self.shape(b)
        todo = [([a], [b])]
        while todo:
            left, right = todo.pop()
            # Neighbours of one shape at either end can always be aligned; at the far end only equal texts are.
            tail = sum(1 for _ in takewhile(lambda p: p[0].shape == p[1].shape and p[0].text == p[1].text, zip(reversed(left), reversed(right))))
            ends = list(zip(left[len(left) - tail :], right[len(right) - tail :]))
            left, right = left[: len(left) - tail], right[: len(right) - tail]
            ends += takewhile(lambda p: p[0].shape == p[1].shape, zip(left, right))
            left, right = left[len(ends) - tail :], right[len(ends) - tail :]
            if len(left) == 1 or len(right) == 1:
                pairs = [p for p in product(left, right) if p[0].label == p[1].label]
                ends += pairs if len(pairs) < 2 else [max(pairs, key=lambda p: self.most(p[0].shape, p[1].shape))]
            elif left and right:
                # The best place to cut the right side where the left one is halved.
                half = len(left) // 2
                x, y = np.array([n.shape for n in left]), np.array([n.shape for n in right])
                cut = int(np.argmax(self.upto(x[:half], y) + self.upto(x[half:][::-1], y[::-1])[::-1]))
                todo += [(left[:half], right[:cut]), (left[half:], right[cut:])]
            yield from ends
            todo += [(x.nodes, y.nodes) for x, y in ends if x.nodes and y.nodes]


def mark(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path} {text}".encode("utf-8", "replace")) - (1 << 63)


def different(pages: list[Page]) -> list[Page]:
    """The pages without copies: of those that have most of their text in common, the first."""
    found: list[tuple[Page, Counter[str], int]] = []
    for page in pages:
        texts = Counter(t for _, t in page.blocks)
        size = sum(len(t) for _, t in page.blocks)
        if not any(2 * sum(len(t) * n for t, n in (texts & seen).items()) > max(size, length) for _, seen, length in found):
            found.append((page, texts, size))
    return [page for page, _, _ in found]


def induce(htmls: list[str]) -> tuple[str | None, list[int]]:
    """The path of the content node of a host's pages, and marks of the template's texts within it."""
    # Copies of one article would make it look like template.
    pages = different([Page(h) for h in dict.fromkeys(htmls)])
    if len(pages) < LEAST_PAGES:
        return None, []
    first, matching = pages[0], TreeMatching()
    same: dict[int, int] = {}
    for other in pages[1:]:
        for a, b in matching.align(first.root, other.root):
            if a.text and a.text == b.text:
                same[id(a)] = same.get(id(a), 1) + 1
    constant = {id(n) for p in [first] for n, _ in p.blocks if same.get(id(n), 1) == len(pages)}
    template = [mark(n.path, t) for n, t in first.blocks if id(n) in constant]
    known, size, titles = set(template), Counter(), Counter()
    for page in pages:
        for node, text in page.blocks:
            if mark(node.path, text) not in known:
                parts = node.path.split("/")
                for depth in range(1, len(parts) + 1):
                    path = "/".join(parts[:depth])
                    size[path] += len(text)
                    titles[path] += parts[-1].startswith("h1.")
    tag = {p: p.rpartition("/")[2].split(".")[0] for p in size}
    # What lies beside an article or main element is left out only if no headline is there.
    bounds = [p for p, n in size.items() if tag[p] in ("article", "main") and n >= MOST_TEXT * size[""] and titles[p] == titles[""]]
    if bounds:
        return min(bounds, key=lambda p: p.count("/")), template
    # Paragraphs of one label share a path, so a content node is never a single paragraph.
    holds = [p for p, n in size.items() if n == size[""] and tag[p] in ("", "html", "body", "section", "div", "td")]
    return max(holds, key=lambda p: p.count("/"), default=None), template


def main_text(html: str | None, content: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The page's blocks of text under its content node, joined by spaces, without template and furniture.

    A page that has most of its text elsewhere is laid out in another way, and all its blocks count.
    """
    blocks = [(n, t) for n, t in Page(html or "").blocks if not template or mark(n.path, t) not in template]
    inside = [t for n, t in blocks if content is not None and (n.path + "/").startswith(content + "/")]
    every = [t for _, t in blocks]
    return " ".join(inside if 2 * sum(map(len, inside)) > sum(map(len, every)) else every)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The wrapper of a host comes from a few of its pages, those with mostly the
    same text counting once.  Pages without host, of hosts with too few different pages,
    or without the host's content node are freed of page furniture only.  A
    null page has an empty text.  Repeated rows are each returned; other
    columns are ignored.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    # For each of several hashes the page where it is smallest: a sample that needs no sorting within a host.
    pick = [F.min_by("page_id", F.xxhash64(F.lit(i), "html")) for i in range(PAGES)]
    picked = stored(rows.where("host is not null").groupBy("host").agg(F.array(*pick).alias("ids")), "picked")
    sample = rows.join(picked.select(F.explode("ids").alias("page_id"), "host").distinct(), ["page_id", "host"], "left_semi")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        content, template = induce(sorted(h for h in group["html"] if h))
        return pd.DataFrame({"wrapped": [group["host"].iloc[0]], "content": [content], "template": [template]})

    wrappers = stored(sample.groupBy("host").applyInPandas(learn, "wrapped string, content string, template array<long>"), "wrappers")

    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        known: dict[bytes, frozenset[int]] = {}
        for html, content, template in batches:
            out = []
            for h, c, t in zip(html, content, template):
                key = b"" if t is None else np.asarray(t).tobytes()
                if key not in known:
                    known.clear() if len(known) > 1000 else None
                    known[key] = frozenset([] if t is None else map(int, t))
                out.append(main_text(h, c, known[key]))
            yield pd.Series(out, dtype=object)

    found = rows.join(wrappers, F.col("host") == F.col("wrapped"), "left").select(
        "page_id", "url", F.pandas_udf(text, "string")("html", "content", "template").alias("text")
    )
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
