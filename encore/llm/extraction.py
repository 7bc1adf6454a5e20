"""Main text of web pages as the best-scoring contiguous stretch of a page.

A page is cut into tags and words.  Words score positive and tags negative, and
the stretch with the highest sum is the content.  How much a tag costs depends
on its name and on whether it opens or closes; a word's score depends on the
element it stands in.  These weights are learned from pages that mark their
main text themselves, with an ``article`` or ``main`` element: log-odds of
standing inside it.  The marking elements themselves never become features, so
the weights serve pages without them.  One linear scan finds the best stretch.

The scan works on the page's blocks (the text between two block-level tags), so
the stretch begins and ends at block borders.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import row_share

SAMPLE_PAGES = 2000
LONGEST_SAMPLED = 50_000

# Elements whose content is not text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "button"}
# Of these, the ones that browsers read to the end of the page if they are not closed.
RAW = {"script", "style", "title", "textarea"}
# Elements that only mark up words inside a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
# Elements that hold what surrounds a page's main text.
ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog"}
# Words in an element's class, id or role that speak against its text.
ASIDE_WORDS = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
                         r"nav\w*|menu|breadcrumbs?|sidebar|header|footer|related|share|social|newsletter|subscribe|"
                         r"comments?|discussion|replies|disqus\w*|search)(?:$|[\s_-])", re.I)
MARKERS = {"article", "main"}
WHOLE = {"html", "body", *MARKERS}  # their labels tell of the page, not of their text
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that give a text its form.  They cost little, wherever the learning pages had them.
FORM_OF_TEXT = {"p", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption",
                "blockquote", "pre", "figure", "figcaption", "hr", "h1", "h2", "h3", "h4", "h5", "h6"}
# Opening one of these ends an open paragraph.
_ENDS_P = {"p", "div", "ul", "ol", "dl", "table", "section", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6",
           "blockquote", "pre", "hr", "form", *ASIDE}

_MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?])")
_TAG_STOP = re.compile(r">|=\s*([\"'])")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LINK, _ASIDE = "in a link", "aside"


class Block:
    """Text between two block-level tags, with what the scan needs to know about it."""

    __slots__ = ("text", "words", "linked", "features", "marked", "label")

    def __init__(self, text: str, linked: int, features: list[str], marked: bool, label: int):
        self.text, self.words, self.linked = text, text.count(" ") + 1, linked
        self.features, self.marked = features, marked
        self.label = label  # the innermost element around it that speaks against its text, or 0


class _Page:
    """Reads a page once from front to back; counts of open elements stand in for looking through them."""

    def __init__(self, page: str):
        self.page, self.found = page, []
        self.tags, self.pieces, self.linked = [], [], 0
        self.stack: list[tuple[str, int]] = []  # open elements, with the number of their label or 0
        self.open: Counter[str] = Counter()
        self.around = [0]  # for each label the one around it
        self.labels = [0]  # the open ones
        self.unclosed: set[str] = set()
        self.last_quote = {q: page.rfind(q) for q in "\"'"}
        self.quotes = True

    def _close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            aside = [_ASIDE] if any(self.open[n] for n in ASIDE) else []
            self.found.append(Block(text, self.linked, self.tags + aside, any(self.open[n] for n in MARKERS), self.labels[-1]))
            self.tags = []
        self.pieces, self.linked = [], 0

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        if self.open["a"]:
            self.linked += len(text.split())

    def _push(self, name: str, names: str) -> None:
        label = 0
        if name == "form" or name not in WHOLE and ASIDE_WORDS.search(names):
            label = len(self.around)
            self.around.append(self.labels[-1])
            self.labels.append(label)
        self.stack.append((name, label))
        self.open[name] += 1

    def _pop(self, name: str) -> None:
        """Close the innermost open element of that name and all within it."""
        while self.open[name]:
            last, label = self.stack.pop()
            self.open[last] -= 1
            if label:
                self.labels.pop()
            if last == name:
                break

    def _tag_end(self, at: int) -> int:
        """Where the tag ends: at the next ``>`` outside quoted values, or at the next at all once quotes are broken."""
        place = at
        while self.quotes and (stop := _TAG_STOP.search(self.page, place)):
            if not stop[1]:
                return stop.start()
            place = stop.end()
            if place <= self.last_quote[stop[1]]:
                place = self.page.index(stop[1], place) + 1
        self.quotes = False
        return self.page.find(">", at)

    def read(self) -> list[Block]:
        page, place = self.page, 0
        while token := _MARKUP.search(page, place):
            self._add(page[place:token.start()])
            place, name = token.end(), (token[2] or "").lower()
            if token[0] == "<!--":
                end = page.find("-->", place)
                place = end + 3 if end >= 0 else len(page)
                continue
            end = self._tag_end(place)
            if end < 0:  # no tag can follow
                place = token.start()
                break
            attributes, place = page[place:end], end + 1
            if not name:
                continue
            if name in SILENT and not token[1]:
                if name == "svg" and attributes.endswith("/") or name in self.unclosed:
                    continue
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, place)
                if close is None:
                    self.unclosed.add(name)
                place = close.end() if close else len(page) if name in RAW else place
                continue
            if name not in INLINE:
                self._close_block()
                if name not in MARKERS:
                    self.tags.append(token[1] + name)
            if token[1]:
                self._pop(name)
            elif name not in VOID:
                if name in _ENDS_P:
                    self._pop("p")
                self._push(name, " ".join(x for m in _NAMES.findall(attributes) for x in m if x))
        self._add(page[place:])
        self._close_block()
        return self.found


def page_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order.  Broken markup is read as browsers read it, as far as it matters here.

    Labels such as "comments" and forms speak against the text within, unless they
    hold more than half of the page's words: then they tell of its layout.
    """
    reader = _Page(page)
    found, around = reader.read(), reader.around
    held, layout = [0] * len(around), [True] * len(around)
    for block in found:
        held[block.label] += block.words
    for label in range(len(around) - 1, 0, -1):
        held[around[label]] += held[label]
    for label in range(1, len(around)):
        layout[label] = layout[around[label]] and 2 * held[label] > held[0]
    for block in found:
        block.label = 0 if layout[block.label] else block.label
    return found


class ContentWeights:
    """Scores of words and tags; ``fit`` learns them from pages that mark their main text."""

    def __init__(self, word: float = 1.0, tags: dict[str, float] | None = None):
        self.word, self.tags = word, tags if tags is not None else {_LINK: -2.0}

    @classmethod
    def fit(cls, pages: Iterator[str]) -> ContentWeights:
        inside, outside, words = Counter(), Counter(), [1, 1]
        for page in pages:
            blocks = page_blocks(page)
            if any(b.marked for b in blocks):
                for b in blocks:
                    (inside if b.marked else outside).update(set(b.features))
                    if not b.label:
                        words[b.marked] += b.words - b.linked
                    (inside if b.marked else outside)[_LINK] += b.linked
        if not outside:
            return cls()
        word = max(math.log(words[1] / words[0]), 0.1)
        odds = {t: math.log((inside[t] + 1) / (outside[t] + 1)) for t in inside.keys() | outside.keys()}
        return cls(word, {t: min(o, -0.01) for t, o in odds.items()})

    def of_tags(self, tags: list[str]) -> float:
        """The score of the tags between a block and the one before."""
        least = -self.word / 4
        return sum(max(self.tags.get(t, least), least) if t.lstrip("/") in FORM_OF_TEXT else self.tags.get(t, -0.5)
                   for t in tags)

    def of_words(self, block: Block) -> float:
        return (block.words - block.linked) * self.word + block.linked * self.tags.get(_LINK, -2.0)


def main_text(page: str, weights: ContentWeights) -> str:
    """The best-scoring stretch of blocks, joined by spaces; of equal ones, the first.

    Blocks inside surrounding elements (menus, footers), forms and labelled elements
    (adverts, comments) are left out even where the stretch runs across them; see
    :func:`page_blocks` for forms and labels around most of a page.  A first-level
    heading stays, whatever its label.  Marks of the main text play no part here.
    """
    best, total, start, chosen, texts, left_out = 0.0, 0.0, 0, (0, 0), [], False
    for block in page_blocks(page):
        if _ASIDE in block.features or block.label and "h1" not in block.features:
            left_out = True
            continue
        # Tags that close what was left out say nothing about this block.
        total += weights.of_tags([t for t in block.features if t[0] != "/"] if left_out else block.features)
        left_out = False
        if total <= 0:  # a stretch begins with words, so it does not pay for the tags before them
            total, start = 0.0, len(texts)
        total += weights.of_words(block)
        texts.append(block.text)
        if total > best:
            best, chosen = total, (start, len(texts))
    return " ".join(texts[slice(*chosen)])


def fit_content_weights(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE_PAGES) -> ContentWeights:
    """Learn the weights from at most ``sample`` pages of up to ``LONGEST_SAMPLED`` characters, drawn row by row."""
    share = min(1.0, sample / max(pages.count(), 1))
    drawn = (pages.where(row_share(pages) < share).select(F.col(html_col).alias("html"))
             .where(F.length("html").between(1, LONGEST_SAMPLED)).limit(sample))
    return ContentWeights.fit(r.html for r in drawn.collect())


def extract_text(pages: DataFrame, weights: ContentWeights, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the page column by the page's main text; other columns are kept.

    Whole pages are read.  A null or empty page, or one without content, gives
    an empty text.  Another column named like ``text_col`` raises an error.
    """
    rest = [c for c in pages.columns if c != html_col]
    if text_col in rest:
        raise ValueError(f"the table already has a column {text_col!r}; name another output column")
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [main_text(page or "", shared.value) for page in rows.column(html_col).to_pylist()]
                yield rows.drop_columns([html_col]).append_column(text_col, pa.array(texts, pa.string()))

    source = pages.select(*[f"`{c}`" for c in rest], F.col(html_col).cast("string").alias(html_col))
    return source.mapInArrow(extract, source.drop(html_col).withColumn(text_col, F.lit("")).schema)
