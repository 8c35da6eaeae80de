"""Main text of web pages, with templates learned from the pages of each host.

The containers of a page form a tree. Each page's tree is aligned with that of one
reference page of its host by simple tree matching. A slot whose text stays the same on
nearly all pages belongs to the host's template; slots that vary are content. What the
markup itself names as navigation, advertising, forms, comments and the like is never content.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.sources.storage import work_root

#: A quote only opens a value after an equals sign; elsewhere, and where it is never closed, it is like any character.
_ATTRIBUTES = r"""(?>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?=>)|[^>]*"""
_TAG = re.compile(rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>)", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
_WORDS = re.compile(r"[a-z]+")
#: Elements whose text is never shown as such. The first ones hold no tags and run to the end of the page if unclosed.
RAW_TEXT = frozenset("script style textarea".split())
UNSEEN = RAW_TEXT | frozenset("noscript template iframe title svg select button head".split())
_UNSEEN_TAGS = {name: re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I) for name in UNSEEN}
CONTAINERS = frozenset("body main article section div nav aside header footer form dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption hr address caption".split())
VOID = frozenset("br hr img input meta link source wbr area base col embed param track".split())
NEVER_CONTENT = frozenset("nav aside footer form dialog menu".split())
#: Containers nested deeper than this belong to the one at this depth, as in browsers, which have such a limit too.
MOST_DEPTH = 100
#: Words of a text that is taken for an article if it is the same everywhere and little else is there.
ARTICLE_WORDS = 40
#: Words that turn a mark in the same name into its opposite, or into a trait of what surrounds it.
MODIFIERS = frozenset("with has without no free".split())
#: Words in a class, id or role that mark a container as something other than the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related reply replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = ("article", "main")


def _marks(attributes: str) -> list[str]:
    """Words of an element's class, id and role, without those of names like `with-sidebar`."""
    names = [n for value in _NAMED.findall(attributes) for n in value.lower().split()]
    words = [_WORDS.findall(n) for n in names]
    return [w for some in words if MODIFIERS.isdisjoint(some) for w in some]


def _closed(source: str, name: str) -> dict[int, int]:
    """Where each closed element of that name begins and ends."""
    begun, ends = [], {}
    for tag in _UNSEEN_TAGS[name].finditer(source):
        if not tag[1] and not tag[0].endswith("/>"):
            begun.append(tag.start())
        elif tag[1] and begun:
            ends[begun.pop()] = tag.end()
    return ends


class Page:
    """Containers of one page, as (label, parent, hidden, in an article, depth), and its text blocks, as (container, raw text).

    A label stands for the names and marks of a container and of all around it. Blocks of any kind that are marked as
    something other than the article are containers too.
    """

    def __init__(self, source: str | None):
        self.nodes: list[tuple[str, int, bool, bool, int]] = [("0", -1, False, False, 0)]
        self.blocks: list[tuple[int, str]] = []
        source = source or ""
        ends: dict[str, dict[int, int]] = {}
        unseen = False
        open_tags: list[tuple[str, int]] = []
        open_names: Counter[str] = Counter()

        def leave(name: str, at: int) -> int:
            """Closes the innermost element of that name with all inside it; returns the container around it."""
            if not open_names[name]:
                return at
            while open_tags:
                inner, around = open_tags.pop()
                open_names[inner] -= 1
                if inner == name:
                    return around
            return at

        here, at, text = 0, 0, []
        while True:
            tag = _TAG.search(source, at)
            if not unseen:
                text.append(source[at : tag.start() if tag else len(source)])
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name == "br":
                text.append(" ")
            if name in BLOCKS:
                self._close(here, text)
                text, unseen = [], False
                if open_names["p"] and not tag[1]:
                    here = leave("p", here)  # a paragraph ends where another block begins
            if name in RAW_TEXT:
                if not tag[1] and not tag[3].endswith("/"):
                    at = next((t.end() for t in _UNSEEN_TAGS[name].finditer(source, at) if t[1]), len(source))
            elif name in UNSEEN:
                if not tag[1] and not tag[3].endswith("/"):
                    if name not in ends:
                        ends[name] = _closed(source, name)
                    # An unclosed one ends at the next block, so that no text after it is lost.
                    unseen = unseen or tag.start() not in ends[name]
                    at = ends[name].get(tag.start(), at)
                elif tag[1]:
                    unseen = False
            elif tag[1]:
                here = leave(name, here)
            elif name in BLOCKS and name not in VOID:
                marks = _marks(tag[3]) if tag[3] else []
                if name in CONTAINERS or open_names[name] or not MARKS.isdisjoint(marks):
                    open_tags.append((name, here))
                    open_names[name] += 1
                    here = self._open(name, marks, here)
        self._close(here, text)

    def _open(self, name: str, marks: list[str], parent: int) -> int:
        label, _, around, inside_article, depth = self.nodes[parent]
        hidden = around or name in NEVER_CONTENT or (name == "header" and not inside_article)
        hidden = hidden or (name not in ("body", *ARTICLE) and not MARKS.isdisjoint(marks))
        if depth >= MOST_DEPTH and hidden == around:
            return parent
        own = ".".join([name, *marks[:3]])
        label = str((int(label) * 1_000_003 + zlib.crc32(own.encode())) % (1 << 61))
        self.nodes.append((label, parent, hidden, inside_article or name in ARTICLE, min(depth + 1, MOST_DEPTH)))
        return len(self.nodes) - 1

    def _close(self, node: int, text: list[str]) -> None:
        joined = "".join(text)
        if joined and not joined.isspace():
            self.blocks.append((node, joined))

    def _sums(self) -> list[int]:
        """Checksum of each container's own text."""
        sums = [0] * len(self.nodes)
        for node, text in self.blocks:
            sums[node] = zlib.crc32(" ".join(text.split()).encode("utf-8", "replace"), sums[node])
        return sums

    def skeleton(self) -> list:
        """The container tree as nested [label, checksum of its own text, children]."""
        trees = [[node[0], total, []] for node, total in zip(self.nodes, self._sums())]
        for tree, node in zip(trees[1:], self.nodes[1:]):
            if node[4] < MOST_DEPTH:
                trees[node[1]][2].append(tree)
        return trees[0]

    def text(self, template: frozenset[str] = frozenset()) -> str:
        """Visible text outside the template; only that of article elements if they hold most of it.

        An article that is the same on all pages, as copies of it at several addresses are, is no template: what the
        template holds stays if it is long and far more than all else.
        """
        sums = self._sums() if template else []
        fixed = {n for n, total in enumerate(sums) if not template.isdisjoint((self.nodes[n][0], f"{self.nodes[n][0]}#{total}"))}
        seen = [(n, " ".join(html.unescape(t).split())) for n, t in self.blocks if not self.nodes[n][2]]
        words = Counter()
        for n, t in seen:
            words[n in fixed] += t.count(" ") + bool(t)
        copied = words[True] >= ARTICLE_WORDS and words[True] > 4 * words[False]
        shown = [(self.nodes[n][3], t) for n, t in seen if copied or n not in fixed]
        articles = [(inside, t) for inside, t in shown if inside]
        most = 2 * sum(len(t) for _, t in articles) >= sum(len(t) for _, t in shown)
        return "\n\n".join(t for _, t in (articles if most else shown) if t)


class _Shapes:
    """Numbers for the shapes of trees, that is their labels without texts. Each pair of shapes is compared once."""

    def __init__(self):
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._shapes: list[tuple[str, tuple[int, ...], int]] = []
        self._shared: dict[tuple[int, int], int] = {}
        self._known: dict[int, int] = {}

    def of(self, tree: list) -> int:
        """The number of a tree's shape. The tree must live as long as this object."""
        if id(tree) not in self._known:
            shape = (tree[0], tuple(map(self.of, tree[2])))
            if shape not in self._numbers:
                self._numbers[shape] = len(self._shapes)
                self._shapes.append((*shape, 1 + sum(self._shapes[c][2] for c in shape[1])))
            self._known[id(tree)] = self._numbers[shape]
        return self._known[id(tree)]

    def shared(self, left: int, right: int) -> int:
        """Largest number of nodes that trees of two shapes share top down."""
        (label, mine, size), (other, others, _) = self._shapes[left], self._shapes[right]
        if left == right or label != other:
            return size if left == right else 0
        if (left, right) not in self._shared:
            same = _equal_start(mine, others)
            best = np.zeros(len(others) - same + 1, np.int64)
            for best in self._rows(mine[same:], others[same:], best):
                pass
            self._shared[left, right] = 1 + sum(self._shapes[c][2] for c in mine[:same]) + int(best[-1])
        return self._shared[left, right]

    def _rows(self, left: Sequence[int], right: Sequence[int], best: np.ndarray) -> Iterator[np.ndarray]:
        """For each further tree on the left, the most nodes shared with the first 0, 1, ... trees on the right."""
        kinds, places = np.unique(np.array(right, np.int64), return_inverse=True)
        for tree in left:
            gain = np.array([self.shared(tree, k) for k in kinds.tolist()], np.int64)[places]
            best = np.append(0, np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain)))
            yield best

    def aligned(self, left: Sequence[int], right: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Places of the trees matched in the best alignment of two lists, from the end.

        Only some rows of the table are kept, and those between them are computed again on the way back, so that memory
        stays small for long lists.
        """
        same = _equal_start(left, right)  # equal trees at the start always match
        i, j = len(left) - same, len(right) - same
        if i and j:
            left, right, step = left[same:], right[same:], isqrt(i) + 1
            best = np.zeros(j + 1, np.int64)
            kept = [best]
            for n, best in enumerate(self._rows(left, right, best), 1):
                if n % step == 0:
                    kept.append(best)
            start = len(left)
            while i and j:
                if i <= start:
                    start = (i - 1) // step * step
                    rows = [kept[start // step], *self._rows(left[start:i], right, kept[start // step])]
                here, above = rows[i - start], rows[i - start - 1]
                if here[j] == above[j]:
                    i -= 1
                elif here[j] == here[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield same + i, same + j
        yield from ((n, n) for n in reversed(range(same)))


def _equal_start(left: Sequence[int], right: Sequence[int]) -> int:
    """How many first items two lists have in common."""
    return next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))


def tree_matching(left: list, right: list) -> tuple[int, list[tuple[list, list]]]:
    """Largest number of nodes that two ordered trees share top down, and the matched pairs."""
    if left[0] != right[0]:
        return 0, []
    shapes = _Shapes()
    pairs, waiting = [], [(left, right)]
    while waiting:
        mine, other = waiting.pop()
        pairs.append((mine, other))
        places = shapes.aligned([shapes.of(c) for c in mine[2]], [shapes.of(c) for c in other[2]])
        waiting += reversed([(mine[2][i], other[2][j]) for i, j in places])
    return len(pairs), pairs


def host_templates(pages: DataFrame, least_pages: int = 3, least_share: float = 0.9) -> DataFrame:
    """Containers that hold the same text on nearly all pages of a host: (host, template).

    The template lists labels, and labels with the checksum of a text where only that text is fixed.

    `pages` has `host`, `page_id` and `html`. Copies of the reference page say nothing about
    what varies and do not count. Only checksums of the containers move between
    executors, and they are summed by host and container, so a large host is no burden.
    """
    work_root(pages.sparkSession)

    @F.arrow_udf("string")
    def skeleton(sources: pa.Array) -> pa.Array:
        return pa.array([json.dumps(Page(s.as_py()).skeleton()) for s in sources], pa.string())

    @F.arrow_udf("array<struct<label:string,same:boolean>>")
    def compared(trees: pa.Array, references: pa.Array) -> pa.Array:
        def slots(tree: str, reference: str) -> Iterator[dict]:
            if tree != reference:
                for mine, other in tree_matching(json.loads(tree), json.loads(reference))[1]:
                    if mine[1] or other[1]:
                        # Containers with one label can differ, so each text of the reference counts by itself too.
                        yield {"label": mine[0], "same": mine[1] == other[1]}
                        yield {"label": f"{mine[0]}#{other[1]}", "same": mine[1] == other[1]}

        rows = [list(slots(t, r)) for t, r in zip(trees.to_pylist(), references.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([("label", pa.string()), ("same", pa.bool_())])))

    trees = pages.select("host", "page_id", skeleton("html").alias("tree")).checkpoint()
    references = trees.groupBy("host").agg(F.min_by("tree", "page_id").alias("reference"))
    slots = trees.join(references, "host").select("host", F.explode(compared("tree", "reference")).alias("slot"))
    seen = slots.groupBy("host", "slot.label").agg(F.count("*").alias("pages"), F.count_if("slot.same").alias("same"))
    fixed = seen.filter((F.col("pages") >= least_pages) & (F.col("same") >= F.col("pages") * least_share))
    return fixed.groupBy("host").agg(F.collect_set("label").alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html", key: str = "page_id") -> DataFrame:
    """`pages` with the main `text` of each page and `n_chars`, its number of code points.

    White space inside a block becomes one space; blocks are joined by an empty line. A null or
    empty page has an empty text. Pages without a readable host are taken as one host.
    Columns named `text` or `n_chars` are replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    templates = host_templates(pages.select(host.alias("host"), F.col(key).alias("page_id"), F.col(source).alias("html")))
    templates = templates.withColumnsRenamed({"host": "__host", "template": "__template"}).checkpoint()
    if fits_broadcast(templates):
        templates = F.broadcast(templates)

    @F.arrow_udf("string")
    def main_text(sources: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(sources, known.to_pylist())
        return pa.array([Page(s.as_py()).text(frozenset(t or ())) for s, t in rows], pa.string())

    joined = pages.drop("text", "n_chars").join(templates, host == F.col("__host"), "left")
    found = joined.withColumn("text", main_text(F.col(source), F.col("__template"))).drop("__host", "__template")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
