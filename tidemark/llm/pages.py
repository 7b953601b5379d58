"""Extract the main text of web pages with a minimum cut.

A page is split into blocks of text.  A classifier judges each block by its
surroundings in the page and by its own text, and its costs become the capacities
between the block and the two terminals, content and boilerplate.  Neighbouring
blocks, and blocks of the same container, are joined by smoothness edges, so that
a block is labelled unlike its surroundings only on strong evidence.  The
minimum cut between the terminals is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
# Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these closes an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset("nav footer header aside form button menu dialog fieldset head".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "disqus feedback footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pagination pager popup privacy promo promoted promotion recommended related reply replies respond response responses search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar topbar widget complementary contentinfo alert discussion".split()
)
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())
# With one of these, a name tells what the page has or is about, not what the element is: "comments-open", "tag-privacy".
STATE_WORDS = frozenset("has no is with without open closed enabled disabled tag category topic".split())
# Smoothness between neighbours, and between blocks of one container.
NEIGHBOUR, CONTAINER = 0.6, 0.8
# What an element's tag, and the words in its attributes, say about the text inside.
TAG_WEIGHT, WORD_WEIGHT = 6.0, 5.0


class Mark:
    """What an element says about the text inside it.  A frame is one that holds other marked elements."""

    def __init__(self, tag: str, weight: float, outer: Mark | None):
        self.tag, self.weight, self.outer, self.frame, self.evidence = tag, weight, outer, False, 0.0
        while outer and not outer.frame and tag not in ("button", "fieldset"):
            outer.frame, outer = True, outer.outer


def _weigh(marks: list[Mark], trust_frames: bool) -> None:
    """Set the evidence of a page's marks, outer ones first.

    The strongest of the marks that agree counts.  Where they don't, the inner one
    does, but a mere name can't make content of a part of a boilerplate element.
    A form around other parts of the page says nothing, nor does the name of any
    frame unless ``trust_frames``.
    """
    for mark in marks:
        named = abs(mark.weight) == WORD_WEIGHT
        silent = mark.frame and mark.weight < 0 and (mark.tag == "form" or named and not trust_frames)
        weight, around = 0.0 if silent else mark.weight, mark.outer.evidence if mark.outer else 0.0
        if weight * around >= 0:
            mark.evidence = max(weight, around, key=abs)
        else:
            mark.evidence = around if named and weight > 0 else weight


class Block(NamedTuple):
    """A block of text with the counts that the classifier looks at."""

    text: str
    linked: int
    container: int
    hidden: bool
    mark: Mark
    heading: bool


def _marks(tag: str, attributes: str) -> tuple[bool, float]:
    """Whether an element is hidden, and how much it is named as content (above 0) or boilerplate (below 0)."""
    hidden = boilerplate = content = False
    for name, value in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "style":
            hidden |= "display:none" in value.replace(" ", "").lower()
        elif name in ("hidden", "aria-hidden"):
            hidden |= value.lower() != "false"
        else:
            for part in value.split():
                words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", part).lower()))
                content |= not CONTENT_WORDS.isdisjoint(words)
                if STATE_WORDS.isdisjoint(words) and tag not in ("html", "body"):
                    # An article must be called nothing else, as "comment", to be none.
                    boilerplate |= bool(words) and words <= BOILERPLATE_WORDS if tag in CONTENT_TAGS else not BOILERPLATE_WORDS.isdisjoint(words)
    if tag in BOILERPLATE_TAGS or tag in CONTENT_TAGS and not boilerplate:
        return hidden, TAG_WEIGHT if tag in CONTENT_TAGS else -TAG_WEIGHT
    return hidden, -WORD_WEIGHT if boilerplate else WORD_WEIGHT if content else 0.0


def blocks(page: str) -> tuple[list[Block], list[Mark]]:
    """The page's blocks of text in order, with white space inside them reduced to single spaces, and its marks."""
    found, parts, linked, links, number = [], [], 0, 0, 0
    # Open elements: tag, number of the element, whether hidden, closest mark.
    marks = [Mark("", 0.0, None)]
    stack = [("", 0, False, marks[0])]

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holder = stack[-2] if len(stack) > 1 and stack[-1][0] in SELF_CLOSING | {"h1", "h2", "h3", "h4", "h5", "h6"} else stack[-1]
            found.append(Block(text, min(linked, len(text)), holder[1], stack[-1][2], stack[-1][3], stack[-1][0] in ("h1", "h2", "h3")))
        parts, linked = [], 0

    at = 0
    for token in TOKEN.finditer(page):
        plain = page[at : token.start()]
        parts.append(plain)
        linked += len(plain) if links else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if token[2] else 1
            continue
        end_block()
        links = 0
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            del stack[depth or len(stack) :]
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack[-1][0] == tag:
                stack.pop()
            hidden, weight = _marks(tag, token[4])
            number += 1
            if weight:
                marks.append(Mark(tag, weight, stack[-1][3]))
            stack.append((tag, number, hidden or stack[-1][2], marks[-1] if weight else stack[-1][3]))
    # A tag that the page's end cuts off is no text.
    parts.append("" if re.match(r"<[a-zA-Z/!?]", page[at:]) else page[at:])
    end_block()
    return found, marks


def _costs(block: Block) -> tuple[float, float]:
    """The cost of calling a block boilerplate, and of calling it content."""
    if block.hidden:
        return 0.0, 100.0
    score = 0.3 + block.mark.evidence
    words = block.text.count(" ") + 1
    score += min(words, 40) / 20 - 2.5 * block.linked / len(block.text)
    score += 0.5 if block.text[-1] in ".!?:;。" else -0.5
    score += 0.6 if block.heading else 0
    return max(score, 0.0), max(-score, 0.0)


def _minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut, by shortest augmenting paths in level graphs."""
    n = len(source)
    s, t = n, n + 1
    out: list[list[int]] = [[] for _ in range(n + 2)]
    head, room = [], []

    def join(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(head))
        out[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((forth, back))

    for node in range(n):
        # What flows straight through a node needs no edges.
        if source[node] > sink[node]:
            join(s, node, source[node] - sink[node], 0.0)
        elif sink[node] > source[node]:
            join(node, t, sink[node] - source[node], 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level, queue = [-1] * (n + 2), deque([s])
        level[s] = 0
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[head[e]] < 0:
                    level[head[e]] = level[a] + 1
                    queue.append(head[e])
        if level[t] < 0:
            return [level[node] >= 0 for node in range(n)]
        tried, path = [0] * (n + 2), []
        while True:
            a = head[path[-1]] if path else s
            if a == t:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[: next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and level[head[e]] == level[a] + 1:
                    path.append(e)
                    break
                tried[a] += 1
            else:
                if not path:
                    break
                tried[head[path.pop() ^ 1]] += 1


def _content(found: list[Block]) -> list[str]:
    """The texts of the blocks that the cut leaves with the content."""
    costs = [_costs(block) for block in found]
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.container in last:
            edges.append((last[block.container], i, CONTAINER))
        last[block.container] = i
    if all(c[1] == 0 for c in costs):
        return [block.text for block in found]
    kept = _minimum_cut([c[0] for c in costs], [c[1] for c in costs], edges)
    return [block.text for block, keep in zip(found, kept) if keep]


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in page order, one per line.

    Where the names of elements leave no content at all, those of frames are not trusted.
    """
    found, marks = blocks(page or "")
    for trust_frames in (True, False):
        _weigh(marks, trust_frames)
        texts = _content(found)
        if texts:
            break
    return "\n".join(texts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array((main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def extract_main_text(pages: DataFrame, markup: str = "html", columns: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of each page, as ``columns`` with ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out.  A null or empty page has an empty text, as has a page
    without content.  Repeated rows are each answered; other columns are ignored.
    """
    rows = pages.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{markup}`").alias("text"))
    return rows.mapInArrow(_extract, rows.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(table_scan(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
