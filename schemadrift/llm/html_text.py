"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of tags from the root. A path's ratios
are its characters and its punctuation marks per text node: articles write
long, punctuated text on few paths, menus short labels on others. The ratios
are smoothed over neighbouring nodes, fused by multiplication, and the paths
above a page's threshold mark its content nodes. The element that holds them,
widened while that adds mostly prose, is the article, and all of its text is returned but for parts whose tag or
class says that they are something else. Such a name is ignored on an element
that holds most of the page's content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import map_batches, portions

#: Elements whose content is never text of the page.
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)", re.I | re.S)
# Every tag ends, at the latest with the page, so no text is read twice.
_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)[^>]*+|[!?][^>]*+)(?:>|\Z)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKS = re.compile(r"[.,;:!?。，；：！？]")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements and words in class, id or role names that mark text beside the article.
BESIDE_TAGS = frozenset("nav header footer aside form head button menu dialog".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer"
    " header menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related replies respond share"
    " sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

#: Bytes from which a block with punctuation is prose and not a label.
PROSE = 80


#: With these words a header is the article's own.
OWN_HEADER = frozenset("article entry post story".split())


@dataclass
class Page:
    """A page's elements, each after the one around it, and its pieces of text.

    Element 0 stands for the page. Paths are numbered: elements of equal tags
    and names, in places with equal paths, have one path.
    """

    parent: list[int]
    tag: list[str]
    path: list[int]
    beside: list[bool]  # the tag or a name says that it is not the article
    texts: list[tuple[int, int, str]]  # element, block and text

    def below(self, start: list, value) -> list:
        """A value for each element, from its own start value and that of the element around it."""
        found = [value(0, start[0], None)]
        for e in range(1, len(self.parent)):
            found.append(value(e, start[e], found[self.parent[e]]))
        return found

    def sums(self, amounts: list[tuple[int, int]]) -> list[int]:
        """For each element the sum of amounts given for elements in it."""
        total = [0] * len(self.parent)
        for e, amount in amounts:
            total[e] += amount
        for e in range(len(total) - 1, 0, -1):
            total[self.parent[e]] += total[e]
        return total

    def inside(self, chosen: set[int]) -> list[bool]:
        """Which elements are, or are in, one of those chosen."""
        return self.below([e in chosen for e in range(len(self.parent))], lambda e, own, around: own or bool(around))


def parse(html: str) -> Page:
    """All elements and texts of a page; open and stray end tags are mended as browsers do.

    Time and memory grow with the page's length, however deeply it is nested.
    """
    html = _RAW.sub(" ", html)
    page, paths = Page([-1], [""], [0], [False], []), {}
    open_, blocks, number = [0], [0], Counter()  # open elements; places of those that aren't inline; how many of each tag
    block = at = 0

    def close(place: int) -> None:
        while len(open_) > place:
            number[page.tag[open_.pop()]] -= 1
        while blocks[-1] >= place:
            blocks.pop()

    for m in _TAG.finditer(html):
        if m.start() > at:
            page.texts.append((open_[-1], block, html[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            page.texts.append((open_[-1], block, " "))
            continue
        if tag not in INLINE:
            block += 1
        if m[1]:
            if number[tag]:
                close(next(i for i in range(len(open_) - 1, 0, -1) if page.tag[open_[i]] == tag))
        elif tag not in VOID and not m[3].endswith("/"):
            if tag not in INLINE:  # a block ends an open paragraph, an item the item before
                last = page.tag[open_[blocks[-1]]]
                if last == "p" or last == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close(blocks[-1])
                blocks.append(len(open_))
            names = " ".join(filter(None, (x for n in _NAMES.findall(m[3]) for x in n))).lower()
            words = set(re.split(r"[^a-z]+", names))
            marks = BESIDE_NAMES & words | BESIDE_TAGS & {tag}
            if marks == {"header"} and (number["article"] or number["main"] or OWN_HEADER & words):
                marks = set()
            page.parent.append(open_[-1])
            page.tag.append(tag)
            page.path.append(paths.setdefault((page.path[open_[-1]], tag, names), len(paths) + 1))
            page.beside.append(bool(marks) and tag not in ("html", "body"))
            open_.append(len(page.tag) - 1)
            number[tag] += 1
    if len(html) > at:
        page.texts.append((open_[-1], block, html[at:]))
    return page


def content_paths(texts: list[tuple[int, str]]) -> set[int]:
    """Paths whose smoothed and fused ratios reach the page's threshold, of texts with their paths."""
    letters, marks, number = Counter(), Counter(), Counter()
    for path, text in texts:
        letters[path] += len(text)
        marks[path] += len(_MARKS.findall(text))
        number[path] += 1
    ratios = np.array([(letters[path] / number[path], (1 + marks[path]) / number[path]) for path, _ in texts])
    window = np.array([0.25, 0.5, 0.25])
    smooth = np.stack([np.convolve(np.pad(r, 1, "edge"), window, "valid") for r in ratios.T])
    fused = defaultdict(float)
    for (path, _), value in zip(texts, smooth.prod(axis=0).tolist()):
        fused[path] = max(fused[path], value)
    limit = min(np.std(list(fused.values())), max(fused.values()))
    return {path for path, value in fused.items() if value >= limit}


def _chosen(page: Page, texts: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    paths = content_paths([(page.path[e], text) for e, _, text in texts])
    return [t for t in texts if page.path[t[0]] in paths]


def wrappers(page: Page, texts: list[tuple[int, int, str]]) -> set[int]:
    """Elements marked as beside the article that hold most of the page's content.

    All marks count where a fifth as much text is in an unmarked <article> or
    <main>: the rest is then a long discussion or the like, not the article.
    """
    marked = {e for e, beside in enumerate(page.beside) if beside}
    if not marked or not texts:
        return set()
    within, chosen = page.inside(marked), _chosen(page, texts)
    total = sum(len(text) for _, _, text in chosen)
    named = page.inside({e for e, tag in enumerate(page.tag) if tag in ("article", "main")})
    if sum(len(text) for e, _, text in texts if named[e] and not within[e]) >= total / 5:
        return set()
    held = page.sums([(e, len(text)) for e, _, text in chosen])
    marks = page.sums([(e, len(_MARKS.findall(text))) for e, _, text in chosen])
    return {e for e in marked if held[e] > total / 2 and marks[e]}


def main_text(html: str) -> str:
    """The article of a page: one line for each block, white space within it as one space."""
    page = parse(html)
    written = [t for t in page.texts if t[2].strip()]
    ignored = wrappers(page, written)
    beside = page.inside({e for e, beside in enumerate(page.beside) if beside and e not in ignored})
    written = [t for t in written if not beside[t[0]]]
    if not written:
        return ""
    chosen = _chosen(page, written)
    held = page.sums([(e, len(text)) for e, _, text in chosen])
    # The innermost element that holds most of the content; numbers grow inwards.
    named = [e for e, size in enumerate(held) if page.tag[e] in ("article", "main") and size >= 0.6 * held[0]]
    article = max(named) if named else _widened(page, max(e for e, size in enumerate(held) if size == held[0]), written)
    within, blocks = page.inside({article}), defaultdict(list)
    for e, block, text in page.texts:
        if within[e] and not beside[e]:
            blocks[block].append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _widened(page: Page, article: int, texts: list[tuple[int, int, str]]) -> int:
    """The outermost element around ``article`` whose further text is mostly prose, not labels or links."""
    around = [article]
    while around[-1]:
        around.append(page.parent[around[-1]])
    step = {e: i for i, e in enumerate(around)}
    # How far out the elements around the article first hold each element.
    level = page.below(list(range(len(page.parent))), lambda e, own, outer: step.get(e, outer))
    linked = page.inside({e for e, tag in enumerate(page.tag) if tag == "a"})
    blocks: dict[tuple[int, int], list[tuple[int, str]]] = defaultdict(list)
    for e, block, text in texts:
        blocks[level[e], block].append((e, text))
    added, prose = [0] * len(around), [0] * len(around)
    for (outer, _), parts in blocks.items():
        text = " ".join("".join(t for _, t in parts).split())
        size, links = len(text.encode()), sum(len(t.strip().encode()) for e, t in parts if linked[e])
        added[outer] += size
        if size >= PROSE and _MARKS.search(text) and links < size / 2:
            prose[outer] += size
    more = good = 0
    for outer in range(1, len(around)):
        more, good = more + added[outer], good + prose[outer]
        if good > more / 2:
            article, more, good = around[outer], 0, 0
    return article


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, -1):
        texts = pa.array([main_text(h) for h in batch.column(-1).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text`` for every row; a null or empty page has the empty text.

    Pages are read whole, one by one, so ids may be null or repeated.
    """
    rows = pages.select(*keep, F.coalesce(F.col(html_col), F.lit("")).alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, _extracted, schema)
