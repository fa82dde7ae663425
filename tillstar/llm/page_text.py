"""The main text of web pages, by a linear-chain conditional random field.

A page is read into leaf blocks: runs of text between block-level tags. Each block has
features of its ancestors' tags, classes and ids, and of its text. The model weighs
them together with the label of the block before, and Viterbi decoding picks the best
labels for the whole page. It is trained on pages that say themselves where their
article is. Each of them is also read a second time with its article tag and some of its
other telling tags and names hidden, so that the model finds main text without them.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import prepare

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = set("head script style template noscript iframe object svg select textarea button".split())
# All that can stand in a head; anything else ends it, with or without its end tag.
_IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
_ARTICLE = {"article", "main"}
_ASIDE = set("nav header footer aside form menu dialog".split())
_ASIDE_NAMES = re.compile(r"\b(ad|ads|advert\w*|banner|breadcrumb\w*|comments?|cookie\w*|menu|nav|newsletter|notice|promo\w*|related|share|sidebar|social|sponsor\w*)\b")
# A tag whose end was left out ends where one of these begins, unless an outer one stands between.
_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot"}, {"table"}),
]
_ENDED_BY = {tag: (ended, outer) for tags, ended, outer in _ENDS for tag in tags}


@dataclass
class Block:
    text: str
    ancestors: frozenset[tuple[str, str]]
    linked: int


class _Reader(HTMLParser):
    """Collects a page's leaf blocks with the tags that they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open tags, each with the block-level ones it stands in. Equal sets are stored once.
        self.open: list[tuple[str, frozenset[tuple[str, str]]]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self._ancestors(), self.linked))
        self.parts, self.linked = [], 0

    def _ancestors(self) -> frozenset[tuple[str, str]]:
        return self.open[-1][1] if self.open else frozenset()

    def _end_open(self, ended: set[str], outer: set[str] | None = None) -> None:
        """End the nearest open tag of ``ended`` and what it holds, unless an outer one is nearer."""
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in ended:
                return self._close(i)
            if tag in outer if outer else tag not in _INLINE:
                return None

    def _end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE:
            self._end_block()
            self._end_open({"p"})
            if tag in _ENDED_BY:
                self._end_open(*_ENDED_BY[tag])
        if tag in _VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        within = self._ancestors()
        if tag not in _INLINE and (tag, names) not in within:
            within |= {(tag, names)}
        self.open.append((tag, within))
        self.hidden += tag in _HIDDEN
        self.links += tag == "a"

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in _HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if any(t not in _INLINE for t, _ in self.open[i:]):
                    self._end_block()
                self._close(i)
                return

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * bool(self.links)


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, without what a browser doesn't show as text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def features(block: Block) -> list[str]:
    """Names of what is true of a block."""
    found = {f"in {tag}" for tag, _ in block.ancestors} | {f"named {n}" for _, names in block.ancestors for n in names.split()}
    found |= {f"words {min(8, len(block.text.split()).bit_length())}", f"linked {4 * block.linked // len(block.text)}", "any"}
    found.add("ends a sentence" if block.text[-1] in ".!?\"'" else "no sentence")
    return sorted(found)


def own_label(block: Block) -> bool:
    """Whether a page that marks its article has the block in it, and not in a part set aside."""
    tags = {tag for tag, _ in block.ancestors}
    return bool(tags & _ARTICLE) and not tags & _ASIDE and not any(_ASIDE_NAMES.search(names) for _, names in block.ancestors)


def disguised(blocks: list[Block], rng: random.Random) -> list[Block]:
    """A page's blocks as if it had no article tag, and only some of its other telling tags and names."""
    shown: dict[tuple[str, str], tuple[str, str]] = {}
    for tag, names in sorted({a for b in blocks for a in b.ancestors}):
        plain = tag in _ARTICLE or (tag in _ASIDE and rng.random() < 0.5)
        shown[tag, names] = ("div" if plain else tag, "" if rng.random() < 0.5 else names)
    return [Block(b.text, frozenset(shown[a] for a in b.ancestors), b.linked) for b in blocks]


@dataclass(frozen=True)
class BlockModel:
    """Weights of features for main text, and of a label after another."""

    weights: dict[str, float]
    follows: tuple[tuple[float, float], tuple[float, float]]

    def main_text(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks together (Viterbi)."""
        best, back = (0.0, 0.0), []
        for n, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in features(block))
            steps = [[best[a] + (self.follows[a][b] if n else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(s[1] > s[0]) for s in steps])
            best = (max(steps[0]), max(steps[1]) + score)
        label, labels = int(best[1] > best[0]), []
        for step in reversed(back):
            labels.append(bool(label))
            label = step[label]
        return labels[::-1]


def fit_blocks(pages: list[list[tuple[list[str], bool]]], passes: int = 30, rate: float = 0.2, penalty: float = 1e-4) -> BlockModel:
    """Maximise the likelihood of labelled pages by stochastic gradient ascent."""
    names = sorted({f for page in pages for found, _ in page for f in found})
    number = {f: i for i, f in enumerate(names)}
    weights, follows = np.zeros(len(names)), np.zeros((2, 2))
    known = [([np.array([number[f] for f in found]) for found, _ in page], np.array([int(y) for _, y in page])) for page in pages if page]
    for turn in range(passes):
        step = rate / (1 + turn / 5)
        for rows, labels in known:
            n = len(rows)
            own = np.array([[0.0, weights[r].sum()] for r in rows])
            before, after = np.zeros((n, 2)), np.zeros((n, 2))
            before[0] = own[0]
            for i in range(1, n):
                before[i] = own[i] + np.logaddexp(before[i - 1, 0] + follows[0], before[i - 1, 1] + follows[1])
                k = n - 1 - i
                after[k] = np.logaddexp(follows[:, 0] + own[k + 1, 0] + after[k + 1, 0], follows[:, 1] + own[k + 1, 1] + after[k + 1, 1])
            total = np.logaddexp(*before[-1])
            chance = np.exp(before[:, 1] + after[:, 1] - total)
            for r, error in zip(rows, labels - chance):
                weights[r] += step * error
            if n > 1:
                pairs = np.exp(before[:-1, :, None] + follows + (own + after)[1:, None, :] - total).sum(axis=0)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                follows += step * (seen - pairs) / n
        weights *= 1 - penalty
    return BlockModel(dict(zip(names, map(float, weights))), tuple(map(tuple, follows.tolist())))


def fit_pages(pages: DataFrame, rows: int = 400, id_col: str = "page_id", html_col: str = "html") -> BlockModel:
    """Train on up to ``rows`` pages that mark their article, chosen by a hash of their id."""
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]"))
    # Find how far the chosen hashes reach first, so that few tasks send pages to the driver.
    place = F.xxhash64(id_col)
    last = marked.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    chosen = marked.where(place <= last).orderBy(place, id_col, F.xxhash64(html_col)).select(html_col).limit(rows).collect()
    rng, labelled = random.Random(0), []
    for row in chosen:
        blocks = read_blocks(row[0])
        labels = [own_label(b) for b in blocks]
        labelled += [[(features(b), y) for b, y in zip(seen, labels)] for seen in (blocks, disguised(blocks, rng))]
    return fit_blocks(labelled)


def extract_text(pages: DataFrame, model: BlockModel, html_col: str = "html") -> DataFrame:
    """Add ``text``: the main text blocks of each page in order, one to a line.

    Character references are decoded and white space inside a block becomes one space.
    Missing and empty pages, and pages without main text, have an empty text. A column
    named ``text`` is replaced.
    """
    prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(pages):
        def one(html):
            blocks = read_blocks(html)
            return "\n".join(b.text for b, main in zip(blocks, model.main_text(blocks)) if main)

        return pages.map(one)

    return pages.withColumn("text", main_text(F.coalesce(F.col(html_col), F.lit(""))))
