"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree of yes-or-no variables: does the element's
text belong to the article? An element's own look gives its potential, and a shared
table of parent-child potentials connects it to its parent. Sum-product messages up and
down the tree give exact marginals, from which pages are extracted and, on labelled
pages, the potentials are trained.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.page_layouts import labelled_pages
from starmart.llm.shared import read_texts

TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.I)
PLAIN_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)([^>]*)>", re.I)
MARKUP = re.compile(r"<(?=[a-z!?/])", re.I)
# Elements whose content is no markup, and what ends them.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I)
       for tag in "script style textarea title template noscript svg iframe select button".split()}
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-keep)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"[a-z]+")
# Character numbers of thousands of digits, which Python's integers refuse.
LEADING_ZEROS = re.compile(r"&#0+(?=[0-9])")
LONG_NUMBER = re.compile(r"&#[0-9]{8,};?")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track".split())
UNSEEN = set("head script style template title noscript textarea select button svg iframe".split())
# An element of these closes an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
KINDS = ["p", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd", "td th tr table tbody thead", "blockquote pre figure figcaption",
         "div", "section", "article", "main", "nav", "header", "footer", "aside", "form fieldset legend", "body html"]
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags.split()}
KEPT = set("article body content entry main post story text".split())
DROPPED = set("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
              "copyright dialog disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation "
              "newsletter notice popup promo promotion related replies reply search share sidebar signup social sponsor "
              "sponsored subscribe tags toolbar widget".split())
FEATURES = len(KINDS) + 6


class Page:
    """Block elements of a page in order of opening, and its text pieces."""

    def __init__(self, source: str):
        self.parents, self.features, self.labels = [-1], [[0.0] * FEATURES], [1]
        self.length, self.linked = [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self._stack = [(0, "")]
        self._open: Counter[str] = Counter()
        self._links = 0
        self._read(source)
        for i, row in enumerate(self.features):
            size = self.length[i]
            row[-1], row[-2] = 1.0, min(1.0, math.log1p(size) / 6)
            row[-3] = self.linked[i] / size if size else 0.0
            row[-4] = float(size > 0)

    def _read(self, source: str) -> None:
        """Split the page into tags and text, in time that grows with its length alone.

        An end that was looked for in vain is not looked for again. After a quote that
        never closes, tags end at the first ``>``.
        """
        at = seek = 0
        last, absent, tags = source.rfind(">"), set(), TAG
        while (start := MARKUP.search(source, seek, last + 1)) is not None:
            begin = seek = start.start()
            stop, tag = -1, None
            if source.startswith("<!--", begin) and "-->" not in absent:
                stop = source.find("-->", begin + 4) + 3
                if stop < 3:
                    absent.add("-->")
                    stop = -1
            if stop < 0 and source[begin + 1] not in "!?":
                tag = tags.match(source, begin)
                if tag is None and tags is TAG and source[begin + 1:begin + 3].strip("/")[:1].isalpha():
                    tags = PLAIN_TAG
                    tag = tags.match(source, begin)
            if tag is not None:
                stop, name = tag.end(), tag[2].lower()
                if name in RAW and not tag[1] and name not in absent:
                    close = RAW[name].search(source, stop)
                    if close is None:
                        absent.add(name)
                    else:
                        stop, tag = close.end(), None
            elif stop < 0:
                stop = source.find(">", begin) + 1
            if begin > at:
                self._text(source[at:begin])
            at = seek = stop
            if tag is not None:
                self._tag(name, bool(tag[1]), tag[3])
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if not text or any(tag in UNSEEN for _, tag in self._stack[-2:]):
            return
        if "&" in text:
            text = html.unescape(LONG_NUMBER.sub("\ufffd", LEADING_ZEROS.sub("&#", text)))
        node = self._stack[-1][0]
        self.pieces.append((node, text))
        size = len(text.strip())
        self.length[node] += size
        self.linked[node] += size if self._links else 0

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._links = 0 if closing else 1
            return
        self.pieces.append((-1, " "))
        if tag in EMPTY:
            return
        if closing:
            while self._open[tag]:
                if self._close() == tag:
                    break
            return
        if tag not in CLOSES and self._stack[-1][1] == "p":
            self._close()
        elif tag in CLOSES:
            while len(self._stack) > 1 and self._stack[-1][1] in CLOSES[tag] | {"p"}:
                self._close()
        row, label = [0.0] * FEATURES, 1
        row[KIND.get(tag, KIND["div"])] = 1.0
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            value = "".join(values).lower()
            if name.lower() == "data-keep":
                label = int(value)
                continue
            names = set(NAME.findall(value))
            row[-5] = max(row[-5], float(bool(names & DROPPED)))
            row[-6] = max(row[-6], float(bool(names & KEPT) and not names & DROPPED))
        self.parents.append(self._stack[-1][0])
        self.features.append(row)
        self.labels.append(label)
        self.length.append(0)
        self.linked.append(0)
        self._stack.append((len(self.parents) - 1, tag))
        self._open[tag] += 1

    def _close(self) -> str:
        tag = self._stack.pop()[1]
        self._open[tag] -= 1
        return tag


def marginals(parents: list[int], fields: list[float], pair: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Probability of each node to be 1, and of each (parent, child) pair of values.

    ``fields`` are log-odds of the nodes alone; ``pair[a][b]`` is the potential of a
    child's value b below a parent's value a. Nodes come after their parents.
    """
    n = len(parents)
    zero, one, up = [0.0] * n, list(fields), [(0.0, 0.0)] * n

    def both(a: float, b: float) -> float:
        high = a if a > b else b
        return high + math.log1p(math.exp(-abs(a - b)))

    for i in range(n - 1, 0, -1):
        up[i] = both(zero[i] + pair[0][0], one[i] + pair[0][1]), both(zero[i] + pair[1][0], one[i] + pair[1][1])
        zero[parents[i]] += up[i][0]
        one[parents[i]] += up[i][1]
    pairs: list[list[float]] = [[0.0] * 4 for _ in range(n)]
    for i in range(n):
        if i:
            # The parent's belief without what came from this child.
            p = parents[i]
            a, b = zero[p] - up[i][0], one[p] - up[i][1]
            joint = [a + pair[0][0] + zero[i], a + pair[0][1] + one[i], b + pair[1][0] + zero[i], b + pair[1][1] + one[i]]
            high = max(joint)
            weights = [math.exp(j - high) for j in joint]
            total = sum(weights)
            pairs[i] = [w / total for w in weights]
            zero[i] += both(a + pair[0][0], b + pair[1][0])
            one[i] += both(a + pair[0][1], b + pair[1][1])
    chance = [1 / (1 + math.exp(min(700.0, zero[i] - one[i]))) for i in range(n)]
    return chance, pairs


@dataclass
class MainTextModel:
    """Weights of an element's features and the parent-child potentials."""

    weights: np.ndarray
    pair: np.ndarray

    def keep(self, page: Page) -> list[float]:
        fields = (np.array(page.features) @ self.weights).tolist()
        return marginals(page.parents, fields, self.pair.tolist())[0]

    def extract(self, source: str) -> str:
        """The main text: blocks in page order, white space as single spaces."""
        page = Page(source)
        keep = self.keep(page)
        return " ".join("".join(text if node < 0 or keep[node] >= 0.5 else " " for node, text in page.pieces).split())


def fit_model(pages: list[str], rounds: int = 60, step: float = 0.15, ridge: float = 1e-3) -> MainTextModel:
    """Maximise the likelihood of labelled pages: observed less expected features."""
    parsed = [Page(source) for source in pages]
    features = [np.array(p.features) for p in parsed]
    weights, pair = np.zeros(FEATURES), np.zeros((2, 2))
    moment = [np.zeros_like(weights), np.zeros_like(pair)]
    size = [np.full_like(weights, 1e-8), np.full_like(pair, 1e-8)]
    for _ in range(rounds):
        slope = [-ridge * weights * len(pages), -ridge * pair * len(pages)]
        for page, rows in zip(parsed, features):
            chance, pairs = marginals(page.parents, (rows @ weights).tolist(), pair.tolist())
            labels = np.array(page.labels)
            slope[0] += rows.T @ (labels - np.array(chance))
            slope[1] -= np.array(pairs)[1:].sum(0).reshape(2, 2)
            np.add.at(slope[1], (labels[page.parents[1:]], labels[1:]), 1)
        for i, value in enumerate((weights, pair)):
            moment[i] = 0.9 * moment[i] + 0.1 * slope[i]
            size[i] = 0.9 * size[i] + 0.1 * slope[i] ** 2
            value += step * moment[i] / np.sqrt(size[i])
    return MainTextModel(weights, pair)


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None, source: str = "html",
                      into: str = "text") -> DataFrame:
    """All rows of ``pages`` with the main text of each whole page.

    A null or empty page has an empty text. A column already named ``into`` is replaced.
    """
    model = model or fit_model(labelled_pages())

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([model.extract(s.as_py() or "") for s in sources], pa.string())

    return pages.withColumn(into, extract(F.col(source)))


def run_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_main_text(read_texts(spark, location, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
