"""Extraction of the main text of web pages.

A page is cut into flat blocks of text. A decision tree tells main text from the rest by each
block's length in words, the share of its words that are linked, the same of its neighbours,
and what the elements around it say (an article, or a menu, advert, form, ...). The tree is
trained on a small labelled table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Elements that run inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark q ruby rp rt s samp small span strike strong sub sup time tt u var "
                   "wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video "
                   "select datalist textarea title".split())
BESIDE = frozenset("nav aside footer form button menu dialog fieldset".split())
MAIN = frozenset(("article", "main"))
#: Names (class, id or role) of elements beside the main text are made of these words alone,
#: or with words that only say which part: "site-footer" is one, "tag-politics" or
#: "has-sidebar" says something about the page.
BESIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|copyright|"
    r"disclaimer|disqus|footer|form|login|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|tags?|toolbar|widget")
PART_WORDS = re.compile(
    r"area|articles?|bar|block|body|bottom|box|buttons?|container|header|inner|items?|left|links?|"
    r"list|main|page|posts?|primary|right|secondary|section|site|slot|text|top|wrap|wrapper|"
    r"\d+(x\d+)?|")
#: Names of elements that hold articles of their own, which aren't the page's.
OTHER_ARTICLES = re.compile(r"(?i)(comments?|replies|related)([-_].*)?")
#: Elements that the start of another one closes when left open.
CLOSED_BY_NEXT = {"p": frozenset(("p",)), "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")),
                  "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)),
                  "td": frozenset(("td", "th")), "th": frozenset(("td", "th")),
                  "option": frozenset(("option",)), "optgroup": frozenset(("option", "optgroup"))}

#: Words of a heading or short paragraph at most. Outside articles, the text around tells these
#: from labels and notes.
SHORT = 11
#: Words of a block that makes short ones before it main text, at least.
LONG = 16

FEATURES = ("beside", "in_main", "words", "links", "words_before", "links_before",
            "words_after", "links_after")


def _is_beside(name: str) -> bool:
    """Whether a class, id or role says that its element is beside the main text."""
    words = name.lower().replace("_", "-").split("-")
    rest = [word for word in words if not BESIDE_WORDS.fullmatch(word)]
    return len(rest) < len(words) and all(map(PART_WORDS.fullmatch, rest))


class _Named:
    """An element whose name puts it beside the main text, unless it holds an article."""

    def __init__(self, outer: _Named | None) -> None:
        self.outer, self.beside = outer, True

    def clear(self) -> None:
        """Takes the mark from this element and all around it."""
        named: _Named | None = self
        while named and named.beside:
            named.beside, named = False, named.outer


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, beside, in main) for each block of a page.

    The page is fed whole. A tag or comment that nothing closes takes the rest of the page with
    it, as in browsers, so that no part is searched for its end again and again.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements that matter: (tag, hidden, beside, in main, link, nearest named one).
        self.open: list[tuple[str, bool, bool, bool, bool, _Named | None]] = []
        # Where in ``open`` the elements of each tag are.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.found: list[tuple[str, int, int, bool, bool, _Named | None]] = []
        self.text: list[str] = []
        self.linked = 0

    @property
    def blocks(self) -> list[tuple[str, int, int, bool, bool]]:
        return [(*block, beside or bool(named and named.beside), in_main)
                for *block, beside, in_main, named in self.found]

    def _state(self) -> tuple[str, bool, bool, bool, bool, _Named | None]:
        return self.open[-1] if self.open else ("", False, False, False, False, None)

    def _close(self, depth: int) -> None:
        """Closes the open elements from ``depth`` on."""
        while len(self.open) > depth:
            self.depths[self.open.pop()[0]].pop()

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, _, beside, in_main, _, named = self._state()
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)),
                               beside, in_main, named))
        self.text, self.linked = [], 0

    def _to_end(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self._to_end(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._to_end(super().parse_endtag(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._to_end(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._to_end(super().parse_pi(i))

    def parse_html_declaration(self, i: int) -> int:
        return self._to_end(self.rawdata.find(">", i) + 1 or -1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in EMPTY or tag in ("head", "body") and self.depths["body"]:
            return
        while self.open and self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            self._close(len(self.open) - 1)
        if tag == "body" and self.depths["head"]:  # a head that was never closed ends here
            self.open = [x for x in self.open if x[0] != "head"]
            self.depths.clear()
            for depth, element in enumerate(self.open):
                self.depths[element[0]].append(depth)
        _, hidden, beside, in_main, link, named = self._state()
        names = [name for k, v in attrs if k in ("class", "id", "role")
                 for name in (v or "").split()
                 if tag not in ("html", "body") and _is_beside(name)]
        shown = dict(attrs)
        hidden |= tag in HIDDEN or "hidden" in shown
        beside |= (tag in BESIDE or tag == "header" and not in_main
                   or any(map(OTHER_ARTICLES.fullmatch, names)))
        if tag in MAIN:
            if named and not beside:
                named.clear()
        elif names:
            named = _Named(named)
        self.depths[tag].append(len(self.open))
        self.open.append((tag, hidden, beside, in_main or tag in MAIN, link or tag == "a", named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.depths.get(tag):
            self._close(self.depths[tag][-1])

    def handle_data(self, data: str) -> None:
        _, hidden, _, _, link, _ = self._state()
        if not hidden:
            self.text.append(data)
            if link:
                self.linked += len(data.split())


def blocks(html: str | None) -> list[tuple[str, int, int, bool, bool]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


def features(page: list[tuple[str, int, int, bool, bool]]) -> Iterator[list[float]]:
    """The values named by ``FEATURES`` for each block; a missing neighbour counts as empty.

    Neighbours are the nearest blocks that are neither beside the main text nor short and
    without links, so that several headings and short paragraphs in a row see the same text.
    """
    sizes = [(float(n), linked / n) for _, n, linked, _, _ in page]

    def nearest(order: range) -> list[tuple[float, float]]:
        found, last = [(0.0, 0.0)] * len(page), (0.0, 0.0)
        for i in order:
            found[i] = last
            if not page[i][3] and (sizes[i][0] > SHORT or sizes[i][1] > 0):
                last = sizes[i]
        return found

    before, after = nearest(range(len(page))), nearest(range(len(page) - 1, -1, -1))
    for i, (_, _, _, beside, in_main) in enumerate(page):
        yield [float(beside), float(in_main), *sizes[i], *before[i], *after[i]]


def train(labelled: DataFrame) -> tuple | float:
    """A decision tree as nested tuples (feature, threshold, left, right), with leaves 0 and 1.

    ``labelled`` has one row for each block: the columns of ``FEATURES`` and ``main`` (0 or 1).
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    tree = DecisionTreeClassifier(labelCol="main", maxDepth=8, seed=1).fit(rows)

    def nested(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return (split.featureIndex(), split.threshold(), nested(node.leftChild()),
                nested(node.rightChild()))

    return nested(tree._java_obj.rootNode())


def is_main(tree: tuple | float, values: list[float]) -> bool:
    node = tree
    while isinstance(node, tuple):
        feature, threshold, left, right = node
        node = left if values[feature] <= threshold else right
    return node > 0.5


def main_text(html: str | None, tree: tuple | float) -> str:
    page = blocks(html)
    return "\n\n".join(block[0] for block, values in zip(page, features(page), strict=True)
                       if is_main(tree, values))


def extract(html: Column, tree: tuple | float) -> Column:
    """The main text of a page, its blocks parted by an empty line; empty for NULL."""
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, tree) for x in batch], dtype=object)
    return F.pandas_udf(run, "string")(html)


#: Kinds of blocks as they occur on pages, for training: whether the elements around them are
#: beside the main text, whether they are in an article, words from and to, linked share, main.
KINDS = (
    (1, 0, 1, 4, 1.0, 0), (1, 0, 5, 30, 0.9, 0), (1, 0, 3, 25, 0.0, 0), (1, 0, 20, 90, 0.1, 0),
    (1, 1, 2, 12, 1.0, 0), (1, 1, 8, 60, 0.0, 0), (1, 1, 30, 200, 0.0, 0),
    (0, 1, 1, 12, 0.0, 1), (0, 1, 10, 60, 0.0, 1), (0, 1, 40, 400, 0.0, 1), (0, 1, 8, 80, 0.3, 1),
    (0, 1, 1, 9, 0.8, 1), (0, 0, 1, 6, 1.0, 0), (0, 0, 1, 7, 0.0, 0), (0, 0, 6, 20, 0.9, 0),
    (0, 0, 16, 60, 0.0, 1), (0, 0, 40, 300, 0.05, 1), (0, 0, 20, 90, 0.2, 1))


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """The small labelled table: each kind of block at several lengths, between neighbours of
    every other kind. Short blocks without links are main text outside an article too when
    they lead to a long one, as headings and short paragraphs do."""
    def leads_to_text(beside, in_main, links, after):
        return not (beside or in_main or links) and after[2] >= LONG and after[4] <= 0.2

    rows = [(beside, in_main, least + (most - least) * q / 4, links,
             (before[2] + before[3]) / 2, before[4], after[2], after[4],
             main or leads_to_text(beside, in_main, links, after))
            for beside, in_main, least, most, links, main in KINDS for q in range(5)
            for before in KINDS for after in KINDS]
    return spark.createDataFrame(
        [tuple(map(float, row)) for row in rows],
        ", ".join(f"{name} double" for name in (*FEATURES, "main")))
