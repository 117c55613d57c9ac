"""Extract the main text of web pages with gradient-boosted trees over their elements.

Each block element is described by its subtree, attributes, depth and siblings, and boosted
trees give the chance that it holds main text. The choice is made for the whole tree at
once: an element can only be kept below kept ones, and the most likely such choice wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelkit.llm.sample_pages import MAIN_MARK, sample_pages
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

TRAINING_PAGES = 1000
TREES, TREE_DEPTH = 25, 5

INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr "
             "math annotation annotation-xml menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace "
             "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript svg iframe object canvas textarea select title annotation "
             "annotation-xml".split())
IN_HEAD = set("html head title meta link base script style template noscript".split())  # any other tag ends the head
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "dt": {"dl"}, "dd": {"dl"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                     "nav ol p pre section table ul".split())
TAGS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "button"},
        {"p", "blockquote", "pre"}, set("h1 h2 h3 h4 h5 h6".split()), {"ul", "ol", "li", "dl"}, {"section", "div"}]
# Words of class, id and role attributes, by what they usually name.
ATTRIBUTES = [set(words.split()) for words in (
    "article body content entry main post story text page", "nav navbar navigation menu breadcrumb breadcrumbs links tabs toolbar",
    "header masthead top branding topbar logo", "footer copyright legal bottom colophon contentinfo",
    "sidebar side aside related widget recommended popular trending complementary rail",
    "ad ads adv advert advertisement advertising banner promo promotion sponsor sponsored slot",
    "cookie cookies consent notice alert gdpr newsletter subscribe popup modal paywall warning",
    "comment comments reply replies discussion responses disqus respond", "search login signup signin form contact register",
    "share sharing social follow buttons")]


class PageTree(HTMLParser):
    """Block elements of a page in order, with their own text blocks; inline elements belong to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.attributes, self.parents, self.depths = ["root"], [frozenset()], [-1], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.text, self.link_text = [0], [0]
        self.open: list[tuple[str, int]] = [("root", 0)]  # inline elements carry the number of their block
        self.hidden = self.links = 0
        self.broken = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if self.open[-1][0] != "head" or tag in IN_HEAD:
                if tag in HIDDEN and tag != "head":
                    self._push(tag, self.open[-1][1])
                return
            self._pop_through({"head"}, set())
        if tag in ENDS_PARAGRAPH:
            self._pop_through({"p"}, {"td", "th", "li", "div", "article", "section", "button"})
        if tag in CLOSED_BY:
            self._pop_through(CLOSED_BY[tag], SCOPES.get(tag, set()))
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE:
            if tag not in EMPTY:
                self._push(tag, self.open[-1][1])
            return
        self.broken = True
        if tag in EMPTY:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        words = re.findall(r"[A-Z]?[a-z]+", names) if names else ()
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.attributes.append(frozenset(map(str.lower, words)))
        self.text.append(0)
        self.link_text.append(0)
        self._push(tag, len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML has no self-closing elements; "/>" means nothing

    def handle_endtag(self, tag: str) -> None:
        self._pop_through({tag}, set())
        if tag not in INLINE:
            self.broken = True

    def _push(self, tag: str, block: int) -> None:
        self.open.append((tag, block))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _pop_through(self, tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element of ``tags`` and what is in it, unless a scope is met first."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                for closed, _ in self.open[at:]:
                    self.hidden -= closed in HIDDEN
                    self.links -= closed == "a"
                del self.open[at:]
                return
            if tag in scopes:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._pop_through({"head"}, set())
        if self.hidden:
            return
        block = self.open[-1][1]
        if self.broken or self.blocks[-1][0] != block:
            if not data.strip():
                return
            self.blocks.append((block, []))
            self.broken = False
        self.blocks[-1][1].append(data)
        self.text[block] += len(data)
        if self.links:
            self.link_text[block] += len(data)


def element_features(tree: PageTree) -> np.ndarray:
    """One row for each block element; sizes are those of its subtree."""
    n = len(tree.tags)
    text, links, elements, paragraphs, children = tree.text[:], tree.link_text[:], [1] * n, [0] * n, [0] * n
    place = [0] * n
    for i in range(1, n):
        place[i] = children[tree.parents[i]]
        children[tree.parents[i]] += 1
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        text[up] += text[i]
        links[up] += links[i]
        elements[up] += elements[i]
        paragraphs[up] += paragraphs[i] + (tree.tags[i] == "p" and tree.text[i] > 0)
    named = [[bool(own & words) for words in ATTRIBUTES] for own in tree.attributes]
    tagged = [[tag in some for some in TAGS] for tag in tree.tags]
    above = [[False] * (len(ATTRIBUTES) + len(TAGS))]  # what any ancestor is named or tagged
    for i in range(1, n):
        up = tree.parents[i]
        above.append([a or b for a, b in zip(above[up], named[up] + tagged[up])])
    text, links, elements, paragraphs, children, place = (
        np.array(x, float) for x in (text, links, elements, paragraphs, children, place))
    parents = np.maximum(np.array(tree.parents), 0)
    sizes = np.column_stack([
        np.log1p(text), links / (text + 1), text / elements, paragraphs, text / (text[0] + 1), text / (text[parents] + 1),
        tree.depths, children[parents], place / np.maximum(children[parents], 1), children])
    return np.hstack([sizes, np.array(named, float), np.array(tagged, float), np.array(above, float)])


def main_elements(tree: PageTree, chances: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements in which every parent of a kept one is kept; the root always is."""
    yes, no = np.log(chances).tolist(), np.log1p(-chances).tolist()
    dropped, kept = no[:], yes[:]
    for i in range(len(yes) - 1, 0, -1):
        up = tree.parents[i]
        dropped[up] += dropped[i]
        kept[up] += max(kept[i], dropped[i])
    keep = [True] * len(yes)
    for i in range(1, len(yes)):
        keep[i] = keep[tree.parents[i]] and kept[i] > dropped[i]
    return np.array(keep)


class BoostedTrees:
    """Trees of a fitted classifier, as nested (feature, threshold, left, right) tuples, for use inside tasks."""

    def __init__(self, description: str, weights: list[float]):
        self.weights = weights
        lines = iter([line.strip() for line in description.split("\n") if re.match(r"\s*(If|Else|Predict)", line)])

        def read():
            line = next(lines)
            if line.startswith("Predict"):
                return float(line.split(":")[1])
            feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
            left = read()
            next(lines)
            return int(feature), float(threshold), left, read()

        self.trees = [read() for _ in weights]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))

        def add(tree, own: np.ndarray, weight: float) -> None:
            if isinstance(tree, float):
                total[own] += weight * tree
            elif len(own):
                left = rows[own, tree[0]] <= tree[1]
                add(tree[2], own[left], weight)
                add(tree[3], own[~left], weight)

        for tree, weight in zip(self.trees, self.weights):
            add(tree, np.arange(len(rows)), weight)
        return 1 / (1 + np.exp(-2 * np.clip(total, -6, 6)))


def fit_page_model(spark: SparkSession, pages: list[str] | None = None) -> BoostedTrees:
    """Boost trees on pages whose main text is marked; by default on TRAINING_PAGES made-up ones."""
    rows = []
    for html in pages or sample_pages(TRAINING_PAGES):
        tree = PageTree(html)
        main = [False] * len(tree.tags)
        for element, parts in tree.blocks:
            main[element] |= MAIN_MARK in "".join(parts)
        for i in range(len(main) - 1, 0, -1):
            main[tree.parents[i]] |= main[i]
        rows += [(own.tolist(), float(label)) for own, label in zip(element_features(PageTree(html.replace(MAIN_MARK, ""))), main)]
    nodes = (spark.createDataFrame(rows, "x array<double>, label double")
             .select(array_to_vector("x").alias("features"), "label").coalesce(2).cache())
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(nodes)
    nodes.unpersist()
    return BoostedTrees(model.toDebugString, list(model.treeWeights))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: blocks in page order, one on each line."""
    trees = [PageTree(html) for html in pages]
    if not trees:
        return []
    features = [element_features(tree) for tree in trees]
    chances = np.split(model.chances(np.concatenate(features)), np.cumsum([len(x) for x in features])[:-1])
    texts = []
    for tree, own in zip(trees, chances):
        kept = main_elements(tree, own)
        blocks = (" ".join("".join(parts).split()) for element, parts in tree.blocks if kept[element])
        texts.append("\n".join(filter(None, blocks)))
    return texts


def extract_main_text(pages: DataFrame, model: BoostedTrees, html_column: str = "html") -> DataFrame:
    """Add ``main_text`` to every row of ``pages``; a null or empty page, or one without main text, has an empty one.

    An existing column of that name is replaced.
    """
    pages = pages.drop("main_text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [page or "" for page in batch.column(html_column).to_pylist()]
            texts = [text for first in range(0, len(html), 256) for text in main_texts(html[first:first + 256], model)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "main_text"])

    return pages.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())]))
