"""Main text of web pages by tag-path ratios.

Every block of text belongs to a path of tags from the root. Per path, the text
and the punctuation per block are summed up, smoothed along the page and fused
into one score. Running text lies under paths with high scores; menus, captions
and notices do not. An ``article`` or ``main`` element raises the score by the
share of the text that it holds; a class, id or role that names something else
lowers it. Headings and short blocks stay with the text around them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL,
)
MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements without an end tag, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold the article, and words in class, id or role that make it unlikely.
OUTSIDE = frozenset("nav footer aside button select dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disclaimer disqus footer masthead menu nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related reply replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# In a name such as with-sidebar, the word tells what is beside the content, not what the element is.
BESIDE = re.compile(r"(?<![^\s_-])(?:with|without|has|no)[_-]+[^\s_-]+")
PUNCTUATION = re.compile(r"[.,;:!?\u3001\u3002\u061f\u00bf\u00a1]")
OWN_SHARE = 0.7   # of a block's smoothed ratio, the rest comes from it and its neighbours alike
KEPT_SHARE = 0.5  # of the best path's score that a path needs
DOUBT = 0.25      # what is left of a score in an element with an outside word


@dataclass
class _Doubt:
    """An element with an outside word (the first one stands for the page)."""

    parent: int
    size: int = 0
    titled: bool = False
    depth: int = 0


@dataclass
class _Element:
    tag: str
    path: int
    outside: bool
    container: int
    doubt: int
    number: int


@dataclass
class _Block:
    text: str
    tag: str
    path: int
    container: int
    doubt: int  # how many doubtful elements it lies in
    parent: int


def _blocks(html: str) -> list[_Block]:
    """Text blocks that may belong to the article, in page order."""
    stack = [_Element("", 0, False, 0, 0, 0)]
    paths: dict[tuple[int, str], int] = {}  # a path's number, from its parent's and the tag
    doubts = [_Doubt(0)]
    elements = 0
    blocks: list[_Block] = []
    pieces: list[str] = []
    containers = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not stack[-1].outside:
            depth = next(d for d in range(len(stack) - 1, -1, -1) if stack[d].tag not in INLINE)
            holder = stack[depth]
            blocks.append(_Block(
                text, holder.tag, holder.path, holder.container, stack[-1].doubt, stack[max(depth - 1, 0)].number
            ))
            doubts[stack[-1].doubt].size += len(text)

    def close_to(depth: int) -> None:
        del stack[max(depth, 1):]

    at = 0
    while token := TOKEN.search(html, at):
        if not stack[-1].outside:
            pieces.append(html[at:token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
        else:
            close_block()
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    if stack[depth].outside and not stack[depth - 1].outside:
                        pieces.clear()
                    close_to(depth)
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, list item or cell of its kind
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag == tag and tag in ("li", "td", "tr", "dd", "dt", "option"):
                    close_to(depth)
                    break
                if stack[depth].tag not in INLINE:
                    break
        if tag in VOID:
            continue
        parent = stack[-1]
        words = {w for m in MARKED.finditer(token[3]) for w in re.split(r"[\s_-]+", BESIDE.sub("", (m[1] or m[2] or m[3] or "").lower()))}
        outside = parent.outside or tag in OUTSIDE or tag == "header" and not parent.container
        doubt = parent.doubt
        if tag == "form" or tag not in ("html", "body") and tag not in CONTAINERS and not words.isdisjoint(OUTSIDE_WORDS):
            if tag in INLINE and not outside:
                close_block()
            doubts.append(_Doubt(doubt))
            doubt = len(doubts) - 1
        if tag == "h1" or tag in CONTAINERS:
            doubts[doubt].titled = True
        container = parent.container
        if tag in CONTAINERS or "main" in words and not container:
            if not container:
                containers += 1
                container = containers
        if outside and not parent.outside and tag in INLINE:
            close_block()
        elements += 1
        path = paths.setdefault((parent.path, tag), len(paths) + 1)
        stack.append(_Element(tag, path, outside, container, doubt, elements))
    if not stack[-1].outside:
        pieces.append(html[at:])
    close_block()
    for doubt in reversed(doubts[1:]):
        doubts[doubt.parent].size += doubt.size
        doubts[doubt.parent].titled |= doubt.titled
    for doubt in doubts[1:]:  # a wrapper around the title and most of the text is no reason for doubt
        wrapper = doubt.titled and 2 * doubt.size > doubts[0].size
        doubt.depth = doubts[doubt.parent].depth + (not wrapper)
    for block in blocks:
        block.doubt = doubts[block.doubt].depth
    return blocks


def _with_surroundings(blocks: list[_Block], chosen: list[bool]) -> list[bool]:
    """Also choose what belongs to chosen blocks: the rest of their article element, headings, and blocks in between."""
    kept = list(chosen)
    inside: dict[int, list[int]] = defaultdict(list)
    for k, block in enumerate(blocks):
        if block.container:
            inside[block.container].append(k)
    for places in inside.values():
        doubt = min((blocks[k].doubt for k in places if chosen[k]), default=-1)
        own = [k for k in places if blocks[k].doubt <= doubt]
        if 2 * sum(len(blocks[k].text) for k in own if chosen[k]) > sum(len(blocks[k].text) for k in own):
            for k in own:
                kept[k] = True
    last: dict[int, int] = {}
    reached = 0
    for k, block in enumerate(blocks):
        if chosen[k]:
            for between in range(max(last.get(block.parent, k), reached), k):
                kept[between] |= blocks[between].doubt <= block.doubt
            if block.parent in last:
                reached = k
            last[block.parent] = k
    for k in range(len(blocks) - 2, -1, -1):
        after = blocks[k + 1]
        if kept[k + 1] and blocks[k].tag in HEADINGS and (blocks[k].parent, blocks[k].doubt) == (after.parent, after.doubt):
            kept[k] = True
    return kept


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    blocks = _blocks(html)
    if not blocks:
        return ""
    paths = [(b.path, b.container, b.doubt) for b in blocks]
    totals: dict[tuple[int, int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    held: dict[int, int] = defaultdict(int)
    for path, block in zip(paths, blocks):
        total = totals[path]
        total[0] += 1
        total[1] += len(block.text)
        total[2] += len(PUNCTUATION.findall(block.text))
        held[block.container] += len(block.text)
    size = sum(held.values())
    held[0] = 0
    ratio = {
        path: math.log1p(chars / n) * (1 + math.log1p(marks / n)) * DOUBT**path[2]
        for path, (n, chars, marks) in totals.items()
    }
    along = [ratio[path] for path in paths]
    score: dict[tuple[int, int, int], float] = defaultdict(float)
    for k, path in enumerate(paths):
        near = along[max(0, k - 1):k + 2]
        mixed = OWN_SHARE * along[k] + (1 - OWN_SHARE) * sum(near) / len(near)
        score[path] += mixed / totals[path][0] * (1 + held[path[1]] / size)
    limit = KEPT_SHARE * max(score.values())
    kept = _with_surroundings(blocks, [score[path] >= limit for path in paths])
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` in place of the html, and ``n_chars``, its code points.

    A null or empty page has an empty text. Rows stay as they are; columns
    named ``text`` and ``n_chars`` are replaced.
    """
    rows = pages.select(*[f"`{c}`" for c in pages.columns if c not in (html_col, "text", "n_chars")], f"`{html_col}`")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*batch.schema.names[:-1], "text", "n_chars"],
            )

    new = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema[:-1], *new]))
