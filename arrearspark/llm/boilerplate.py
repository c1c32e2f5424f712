"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is a row of text blocks. A classifier's evidence for or against each block becomes its
capacity to the terminals "content" and "boilerplate"; neighbouring blocks are joined by
smoothness edges, the stronger the closer they are in the DOM. The minimum cut, found by
maximum flow, labels all blocks at the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import extended

FIT_PAGES = 1_000
FIT_CHARACTERS = 50_000

# Every alternative matches up to the page's end at the latest, so no part is searched twice. Quotes
# count only behind an equals sign, and only if they are closed.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
_HEAD_END = re.compile(r"</head\b[^>]*(?:>|\Z)|(?=<body\b)", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is no text of the page.
UNREAD = frozenset("script style noscript template svg math iframe object canvas audio video head "
                   "title textarea select option datalist".split())
# Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
    "search section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold a page's own text, and those that hold what surrounds it.
CONTENT = frozenset({"article", "main"})
SURROUNDINGS = frozenset("nav aside footer button menu dialog search".split())
# Elements that surround the text, like the names below, unless they enclose most of it.
FORMS = frozenset({"form", "fieldset"})
# Words in class, id and role attributes that name what surrounds the text. A wrapper of the whole
# page may bear them too, as in "has-sidebar".
NAMED_SURROUNDINGS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs complementary contentinfo "
    "cookie cookies consent copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promoted promotion search sidebar signup "
    "sponsor sponsored subscribe".split())
# Words that as often name a part of the text, such as a picture or a quotation between paragraphs.
NAMED_EXTRAS = frozenset("banner share sharing skip social toolbar widget".split())
# Words that name the text itself, and those that name readers' texts, even in an article.
NAMED_CONTENT = frozenset("article content entry main post story".split())
NAMED_REPLIES = frozenset("comment comments discussion related replies reply respond".split())

# Evidence of a block's kind. Where nothing tells (0), text counts as content on a page without an
# article, and rather not beside one (None). Words can outweigh that and the name of an extra (-1),
# so the neighbours decide on short runs.
_EVIDENCE = {1: 8.0, 0: 2.0, None: -1.0, -1: -2.5, -2: -8.0}
_LEARNED = 3.0  # the most that a block's words count for or against it
_NEAR, _FAR = 2.0, 0.5  # smoothness between blocks of one parent, and between others


@dataclass
class Block:
    """A run of text between block tags."""

    text: str
    tag: str
    parent: int
    linked: float  # share of its characters inside links
    element: int
    kind: int | None = 0  # 1 in the article, -2 in surroundings, -1 in an extra, 0 or None if nothing tells


@dataclass
class Element:
    """An element of a page, and what its tag and attributes say of its text."""

    tag: str
    above: int
    block: int  # the nearest element that makes blocks, itself included
    mark: str
    size: int = 0  # characters of text inside, without surroundings that are certain


def text_blocks(page: str) -> list[Block]:
    """Cut a page into blocks, with white space inside a block as single spaces.

    Missing end tags are put up with: an end tag closes all that is open inside its element,
    and a new block ends an open paragraph. The time grows with the length of the page alone.
    """
    blocks: list[Block] = []
    elements = [Element("", 0, 0, "")]
    stack = [0]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    headless = False

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                inner = elements[stack[-1]].block
                blocks.append(Block(text, elements[inner].tag, inner, min(1.0, linked / len(text)), stack[-1]))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if opened["a"] else 0

    def close() -> None:
        opened[elements[stack.pop()].tag] -= 1

    while found := _TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in UNREAD and not closing and not attributes.endswith("/"):
            if tag != "head":
                end = re.compile(f"</{tag}\\b[^>]*(?:>|\\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not headless:
                end = _HEAD_END.search(page, at)
                headless = not end
                at = end.end() if end else at
            continue
        if tag == "br":
            add(" ")
        if tag in BLOCKS:
            finish()
        if closing:
            if opened[tag]:
                while elements[stack[-1]].tag != tag:
                    close()
                close()
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in BLOCKS:
                while stack[-1] and elements[stack[-1]].tag not in BLOCKS:
                    close()  # inline elements that were never closed
                if elements[stack[-1]].tag == "p" or elements[stack[-1]].tag == tag == "li":
                    close()
            above, number = stack[-1], len(elements)
            elements.append(Element(tag, above, number if tag in BLOCKS else elements[above].block,
                                    _mark(tag, attributes)))
            stack.append(number)
            opened[tag] += 1
    add(page[at:])
    finish()
    _set_kinds(blocks, elements)
    return blocks


def _mark(tag: str, attributes: str) -> str:
    """What an element's tag and names say: surroundings, article, named, extra, header, text or nothing."""
    if tag in SURROUNDINGS:
        return "surroundings"
    names = set()
    if attributes and tag not in ("html", "body"):
        names = {part for groups in _NAMES.findall(attributes.lower()) for name in groups
                 for part in _PARTS.findall(name)}
        if names & NAMED_REPLIES or _HIDDEN.search(attributes):
            return "surroundings"
    if tag in CONTENT:
        return "article"
    if tag in FORMS or names & NAMED_SURROUNDINGS:
        return "named"
    if names & NAMED_EXTRAS:
        return "extra"
    if tag == "header":
        return "header"
    return "text" if tag in ("div", "section") and names & NAMED_CONTENT else ""


def _set_kinds(blocks: list[Block], elements: list[Element]) -> None:
    """Tell each block's kind from the elements around it.

    An element named like surroundings is a mere wrapper if it encloses most of the page's article
    or, on a page without one, most of its text.
    """
    certain, within = [False] * len(elements), [False] * len(elements)
    for number, element in enumerate(elements):
        certain[number] = certain[element.above] or element.mark == "surroundings"
        within[number] = within[element.above] or element.mark == "article"
    with_article = any(within[b.element] and not certain[b.element] for b in blocks)
    for block in blocks:
        if not certain[block.element] and within[block.element] >= with_article:
            elements[block.element].size += len(block.text)
    for element in reversed(elements[1:]):
        elements[element.above].size += element.size
    kinds: list[int | None] = [None if with_article else 0]
    for number, element in enumerate(elements[1:], 1):
        above, mark = kinds[element.above], element.mark
        wraps = 2 * element.size > elements[0].size
        if certain[number] or above == -2 or mark == "header" and above != 1 or mark == "named" and not wraps:
            kinds.append(-2)
        elif mark == "article" or mark == "text" and above == 0:
            kinds.append(1)
        else:
            kinds.append(-1 if mark == "extra" and not wraps else above)
    for block in blocks:
        block.kind = kinds[block.element]


def _traits(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return (f"tag {block.tag}", f"words {min(words.bit_length(), 7)}",
            f"linked {round(block.linked * 4)}", f"ends {block.text[-1] in '.!?:;\"”»'}")


def fit_block_evidence(pages: Iterable[str]) -> dict[str, float]:
    """Log odds of content for each trait of a block, from blocks whose elements tell their kind."""
    counts = {1: Counter(), -1: Counter()}
    totals = Counter()
    for page in pages:
        for block in text_blocks(page):
            if block.kind:
                kind = max(block.kind, -1)
                counts[kind].update(_traits(block))
                totals[kind] += 1
    if not totals[1] or not totals[-1]:
        return {}
    return {trait: float(np.log((counts[1][trait] + 1) / (totals[1] + 2))
                         - np.log((counts[-1][trait] + 1) / (totals[-1] + 2)))
            for trait in sorted(counts[1] | counts[-1])}


_LEAST = 1e-12


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node stays with the source in a minimum cut.

    A node has capacity ``evidence`` from the source, or its negative to the sink. Nodes whose
    evidence outweighs all their edges are settled at once; augmenting paths settle the others.
    Where both sides cost the same, a node without evidence of its own goes to the sink.
    """
    around: list[dict[int, float]] = [{} for _ in evidence]
    for (one, other), weight in edges.items():
        around[one][other] = around[other][one] = around[one].get(other, 0) + weight
    left, side = list(evidence), [None] * len(evidence)
    waiting = deque(range(len(left)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(left[node]) > sum(around[node].values()):
            side[node] = left[node] > 0
            for other, weight in around[node].items():
                left[other] += weight if side[node] else -weight
                del around[other][node]
                waiting.append(other)
    # What flows along an edge one way makes room for as much the other way. Nodes from which no
    # sink can be reached never lie on a later path, so they stay with the source for good.
    for start in range(len(left)):
        while side[start] is None and left[start] > _LEAST:
            before: dict[int, int | None] = {start: None}
            queue, end = deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in around[node].items():
                    if room > _LEAST and other not in before and side[other] is None:
                        before[other] = node
                        queue.append(other)
                        if left[other] < -_LEAST:
                            end = other
                            break
            if end is None:
                for node in before:
                    side[node] = True
                break
            path = [end]
            while before[path[-1]] is not None:
                path.append(before[path[-1]])
            flow = min(left[start], -left[end], *(around[b][a] for a, b in zip(path, path[1:], strict=False)))
            left[start] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:], strict=False):
                around[b][a] -= flow
                around[a][b] += flow
    return [bool(s) for s in side]


def main_text(page: str | None, evidence: dict[str, float]) -> str:
    """Text of the blocks that the minimum cut leaves with the content, joined by spaces."""
    blocks = text_blocks(page or "")
    costs = [_EVIDENCE[b.kind] + float(np.clip(
        sum(evidence.get(t, 0) for t in _traits(b)), -_LEARNED, _LEARNED)) for b in blocks]
    edges = {(at, at + 1): _NEAR if a.parent == b.parent or a.kind and a.kind == b.kind else _FAR
             for at, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))}
    last: dict[int, int] = {}
    for at, block in enumerate(blocks):  # the nearest earlier block of the same element
        if (before := last.get(block.parent, at)) < at - 1:
            edges[before, at] = _FAR
        last[block.parent] = at
    return " ".join(b.text for b, keep in zip(blocks, minimum_cut(costs, edges), strict=True) if keep)


def train_block_evidence(pages: DataFrame, rows: int = FIT_PAGES,
                         characters: int = FIT_CHARACTERS) -> dict[str, float]:
    """Fit the classifier to about ``rows`` pages (html) of at most ``characters``.

    The pages label themselves: elements such as article and nav tell the kind of their blocks.
    """
    usable = pages.where(F.length("html") <= characters).select("html")
    share = 1_000_000 * rows / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share).limit(2 * rows)
    return fit_block_evidence(row.html for row in sample.collect())


def extract_main_text(pages: DataFrame, evidence: dict[str, float]) -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages (html): the article without what surrounds it.

    Pages are read whole; NULL, empty and textless ones have an empty text. Existing columns of
    the two names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    names = [*pages.columns, "text", "n_chars"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), evidence) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=names)

    return pages.mapInArrow(extract, extended(pages, "text string, n_chars long"))
