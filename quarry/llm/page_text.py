"""Main text of web pages: a linear-chain conditional random field over a page's text blocks.

A page is cut into its leaf blocks.  Each block is described by its ancestors'
tags and class words and by its text; the field, trained on labelled pages, says
which blocks belong to the article, and Viterbi decoding picks the best sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import map_arrow, text_blocks
from quarry.llm.labelled_pages import labelled_pages

_TAG_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: What ends a tag, or starts a quoted value in which ``>`` ends nothing.
_TAG_MARK = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is no markup: it goes on to their end tag, or to the end of the page.
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in "script style title textarea iframe".split()}
#: Other elements whose content is never text of the page.  Without an end tag of their own they hide nothing.
HIDDEN = frozenset("template noscript svg select object".split())
#: Elements that start and end a text block.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that an opening tag of the same kind closes, unless one of these was opened in between.
_SIBLINGS = {"p": ("td", "li", "div"), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}
#: What class words say about a part of a page.
ROLES = {
    "article": "article content entry main post story body text",
    "comment": "comment comments reply replies discussion disqus respond",
    "side": "sidebar side aside widget related recommended teaser more rail",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs tabs pagination pager toc skip",
    "notice": "cookie cookies consent notice banner alert popup modal gdpr overlay",
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion",
    "form": "form login signup subscribe newsletter search register",
    "frame": "header footer masthead copyright legal social share sharing byline meta tags",
}
_ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}


@dataclass
class Block:
    """Text of a leaf block, what its ancestors are, the share of linked signs, and its label where the page has one."""

    path: frozenset[str]
    leaf: str
    text: str
    linked: float
    main: bool


def _roles(attributes: str) -> list[str]:
    """The roles that class words name; an article's comments or adverts are no article."""
    if not attributes:
        return []
    words = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    found = {_ROLE_OF[w] for w in re.split(r"[^a-z]+", words) if w in _ROLE_OF}
    return sorted(found - {"article"} or found)


def _tag_end(html: str, at: int, endless: set[int]) -> int:
    """The place after the tag whose attributes start at ``at``, or -1 if a quoted value never ends.

    ``endless`` collects the values after which no tag ends, so that no part of a page is searched again and again.
    """
    values = []
    while mark := _TAG_MARK.search(html, at):
        if not mark.group(1):
            return mark.end()
        if mark.end() in endless:
            break
        values.append(mark.end())
        at = html.find(mark.group(1), mark.end()) + 1
        if not at:
            break
    endless.update(values)
    return -1


def _closes_itself(attributes: str) -> bool:
    """Whether a slash ends the tag; an unquoted value takes the slash after it, so ``<svg class=icon/>`` is not closed."""
    if not attributes.endswith("/"):
        return False
    *before, last = attributes.split()
    return '"' in last or "'" in last or not ("=" in last or (before and before[-1].endswith("=")))


def _tags(html: str) -> list[tuple[int, int, str, bool, str]]:
    """Where each tag starts and what follows it starts, its name, whether it closes, and its attributes.

    Comments have no name.  Raw elements are one tag with their content, and hidden
    ones that have an end tag are too.  Only ``svg``, ``math`` and what is in them can
    close themselves.  A tag that the end of the page cuts off lasts to the end.
    """
    tags, at, drawings = [], 0, 0
    endless: set[int] = set()
    unclosed: dict[str, list[int]] = {name: [] for name in HIDDEN}
    while found := _TAG_START.search(html, at):
        start, inside = found.span()
        closes, name = bool(found.group(2)), (found.group(3) or "").lower()
        if found.group(1):
            at = html.find("-->", start + 2) + 3
            at = at if at > 2 else len(html)
            tags.append((start, at, "", False, ""))
            continue
        at = _tag_end(html, inside, endless) if name else -1
        if at < 0:
            at = html.find(">", inside) + 1 or len(html) + 1
        attributes = html[inside:at - 1]
        drawing = name in ("svg", "math")
        alone = (drawing or drawings > 0) and _closes_itself(attributes)
        if drawing and not alone:
            drawings = max(0, drawings - 1) if closes else drawings + 1
        if name in _RAW_ENDS and not closes and not alone:
            end = _RAW_ENDS[name].search(html, at)
            at = html.find(">", end.end()) + 1 or len(html) if end else len(html)
        elif name in HIDDEN and closes and unclosed[name]:
            first = unclosed[name].pop()
            start = tags[first][0]
            del tags[first:]
            for places in unclosed.values():
                while places and places[-1] >= first:
                    places.pop()
        elif name in HIDDEN and not closes and not alone:
            unclosed[name].append(len(tags))
        tags.append((start, at, name, closes, attributes))
    return tags


class _OpenElements:
    """The open block elements, each with what it and its ancestors are; every step takes the same time at any depth."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
        self.places: dict[str, list[int]] = {name: [] for name in BLOCKS}

    def open(self, name: str, attributes: str) -> None:
        _, path, main = self.stack[-1]
        own = {f"in {name}"}
        if name not in ("html", "body"):
            roles = _roles(attributes)
            own.update(f"in .{r}" for r in roles)
            if roles:
                path = frozenset(x for x in path if not x.startswith("near "))
                own.update(f"near .{r}" for r in roles)
        self.places[name].append(len(self.stack))
        self.stack.append((name, path if own <= path else path | own, main or "data-main" in attributes))

    def close(self, name: str) -> None:
        """Closes the innermost such element and all in it, if it is open and none of its containers was opened in it."""
        place = self._last(name)
        if place and all(place > self._last(other) for other in _SIBLINGS.get(name, ())):
            while len(self.stack) > place:
                self.places[self.stack.pop()[0]].pop()

    def _last(self, name: str) -> int:
        return self.places[name][-1] if self.places[name] else 0


def leaf_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space made single.

    Tags may be unclosed or badly nested.  Empty blocks are left out.
    """
    blocks: list[Block] = []
    opened = _OpenElements()
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            name, path, main = opened.stack[-1]
            blocks.append(Block(path, name, text, min(1.0, linked / len(text)), main))
        parts.clear()
        linked = 0

    for start, stop, name, closes, attributes in _tags(html):
        if start > at:
            parts.append(html[at:start])
            linked += links and start - at
        at = stop
        if name == "a":
            links = int(not closes)
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            links = 0
            if closes or name in _SIBLINGS:
                opened.close(name)
            elif opened.stack[-1][0] == "p":
                opened.close("p")
            if not closes and name != "hr":
                opened.open(name, attributes)
    parts.append(html[at:])
    end_block()
    return blocks


def _features(block: Block) -> set[str]:
    length = len(block.text)
    return {
        *block.path, f"leaf {block.leaf}",
        "long" if length > 200 else "medium" if length > 60 else "short",
        "links" if block.linked > 0.5 else "some links" if block.linked > 0.1 else "no links",
        "sentence" if block.text[-1] in ".!?…\"'”»)" else "no sentence",
        "rights" if "©" in block.text or "all rights" in block.text.lower() else "no rights"}


class BlockField:
    """The field: weights of features for main text, and of the four transitions (from, to; 1 is main text)."""

    def __init__(self, pages: Iterable[list[Block]], steps: int = 1500, ridge: float = 0.00003) -> None:
        pages = [page for page in pages if page]
        features = [[_features(b) for b in page] for page in pages]
        names = sorted({f for page in features for own in page for f in own})
        shape = len(pages), max(map(len, pages), default=0)
        table, labels, real = np.zeros((*shape, len(names) + 1)), np.zeros(shape, int), np.zeros(shape, bool)
        for row, page in enumerate(pages):
            real[row, :len(page)] = True
            labels[row, :len(page)] = [b.main for b in page]
            table[row, :len(page)] = [[*(f in own for f in names), True] for own in features[row]]
        weights, self.moves = np.zeros(len(names) + 1), np.zeros((2, 2))
        known = np.zeros((2, 2))
        np.add.at(known, (labels[:, :-1][real[:, 1:]], labels[:, 1:][real[:, 1:]]), 1)
        speed = [np.zeros_like(weights), np.zeros_like(self.moves)]
        for _ in range(steps if pages else 0):
            single, pairs = self.expected(table @ weights, real, self.moves)
            slopes = np.tensordot((labels - single) * real, table, 2), known - pairs
            for k, value in enumerate((weights, self.moves)):
                speed[k] = 0.8 * speed[k] + slopes[k] / real.sum() - ridge * value
                value += speed[k]
        self.weights = dict(zip([*names, ""], weights.tolist()))

    @staticmethod
    def expected(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text per page and block, and expected transitions, by forward and backward sums.

        ``real`` marks the blocks of each page; those after its end change nothing.
        """
        emitted = np.stack([np.zeros_like(scores), scores], 2)
        forward, backward = emitted.copy(), np.zeros_like(emitted)
        for k in range(1, scores.shape[1]):
            step = emitted[:, k] + np.logaddexp(*(forward[:, k - 1, i, None] + moves[i] for i in (0, 1)))
            forward[:, k] = np.where(real[:, k, None], step, forward[:, k - 1])
        for k in range(scores.shape[1] - 2, -1, -1):
            after = emitted[:, k + 1] + backward[:, k + 1]
            step = np.logaddexp(*(moves[:, j] + after[:, j, None] for j in (0, 1)))
            backward[:, k] = np.where(real[:, k + 1, None], step, 0)
        whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (emitted + backward)[:, 1:, None, :] - whole[..., None, None])
        return np.exp((forward + backward)[..., 1] - whole) * real, pairs[real[:, 1:]].sum(0)

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks that the likeliest sequence of labels marks as main text."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        other = main = 0.0
        back = []
        for k, block in enumerate(blocks):
            score = self.weights[""] + sum(self.weights.get(f, 0.0) for f in _features(block))
            if k:
                back.append((main + ba > other + aa, main + bb >= other + ab))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb)
            main += score
        state, chosen = main > other, []
        for k in range(len(blocks) - 1, -1, -1):
            if state:
                chosen.append(blocks[k])
            if k:
                state = back[k - 1][state]
        return chosen[::-1]


def extract_main_text(pages: DataFrame, labelled: Iterable[str] | None = None, key: str = "page_id", html: str = "html",
                      carry: str | None = None) -> DataFrame:
    """``key`` and the main ``text`` of every page: its blocks in order, one to a line.

    The text column ``carry`` is passed on unchanged if given.

    ``labelled`` are the pages to train on, with ``data-main`` on the elements that
    hold main text; by default they are made-up pages of common layouts.  NULL, an empty page and a page without main text give an empty
    text.  Repeated rows each give a row, and other columns are ignored.
    """
    model = BlockField(map(leaf_blocks, labelled_pages() if labelled is None else labelled))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = ["\n".join(b.text for b in model.main_blocks(leaf_blocks(page or ""))) for page in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("carried"), pa.array(texts, pa.string())],
                                             ["key", "carried", "text"])

    source = pages.select(pages[key].alias("key"), (pages[carry] if carry else F.lit(None)).cast("string").alias("carried"),
                          pages[html].cast("string").alias("html"))
    kind = source.schema["key"].dataType.simpleString()
    found = map_arrow(source, run, f"key {kind}, carried string, text string")
    return found.select(F.col("key").alias(key), *([F.col("carried").alias(carry)] if carry else []), "text")
