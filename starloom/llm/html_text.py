"""The main text of web pages, by tag-path ratios.

A page is read into blocks of text, each under its path of block elements from the root.
Paths that only hold page furniture by their markup (menus, footers, forms, adverts,
reader comments and the like) are set aside. For every other path the text length
and the punctuation outside links are averaged over its blocks, smoothed along the page
and fused into one score; paths well below the page's best are dropped. Short blocks, such as
headings, that sit in the same container as the chosen paths belong to the text as well.

Inside a block white space becomes one space; blocks are joined by a line break. A null or
empty page, or one without content, gives an empty text. Pages are handled one by one, so repeated
rows give repeated results, and other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'<>][^\s<>]*)|[^<>])*+)>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: An opening tag ends an open element of these kinds; paragraphs end at any block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead"
    r"|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|replies|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-]|\d)", re.I)
#: Inside the article only these names mean that a part is not the article's own text.
FOREIGN_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|replies|sponsor\w*)(?:$|[\s_-]|\d)", re.I)
ARTICLE_TAGS = {"article", "main"}
#: Blocks that may join the text although their parent holds the whole page.
TEXT_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "blockquote", "pre", "td", "th", "figcaption"}
PUNCTUATION = re.compile(r"[.,;:!?。，،]")
ARTICLE_WEIGHT = 4.0
THRESHOLD = 0.1


class Paths:
    """Element paths of one page, numbered; each knows its parent, tag and whether it is furniture."""

    def __init__(self):
        self.numbers: dict[tuple[int, str], int] = {}
        self.parent, self.tag, self.furniture, self.article = [-1], [""], [False], [False]

    def child(self, parent: int, tag: str, names: str) -> int:
        key = (parent, f"{tag} {names}")
        if key not in self.numbers:
            self.numbers[key] = len(self.tag)
            self.parent.append(parent)
            self.tag.append(tag)
            # A header inside an article holds its heading; elsewhere it is the page's.
            known = FOREIGN_NAMES if self.article[parent] else FURNITURE_NAMES
            own = tag in FURNITURE_TAGS or tag == "header" and not self.article[parent] \
                or tag not in ("html", "body", *ARTICLE_TAGS) and bool(known.search(names))
            self.furniture.append(self.furniture[parent] or own)
            self.article.append(self.article[parent] or tag in ARTICLE_TAGS)
        return self.numbers[key]


def blocks(page: str) -> tuple[Paths, list[tuple[int, str, int]]]:
    """The page's text blocks in order: path, text and how many of its characters are links."""
    paths, found = Paths(), []
    stack: list[tuple[str, int]] = [("", 0)]
    text: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            found.append((stack[-1][1], joined, linked))
        text.clear()
        linked = 0

    def close(tags: set[str], barrier: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                flush()
                del stack[depth:]
                return
            if stack[depth][0] in barrier:
                return

    for match in MARKUP.finditer(page):
        raw, end, tag, attributes = match.groups()
        if tag is None:
            token = match[0]
            if token[0] != "<" or token == "<":
                text.append(token)
                linked += len(token) * in_link
            elif raw:
                text.append(" ")
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not end
        if tag in VOID or tag in INLINE:
            text.append(" " if tag in VOID else "")
            continue
        if end:
            close({tag}, set() if tag != "p" else {"article", "div", "section"})
            continue
        flush()
        close({"p"}, {"table", "div", "section", "article"})
        if tag in ENDS:
            close(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        names = " ".join(filter(None, sum(NAMES.findall(attributes), ()))) if attributes else ""
        stack.append((tag, paths.child(stack[-1][1], tag, names.lower())))
    flush()
    return paths, found


def path_scores(paths: Paths, found: list[tuple[int, str, int]]) -> dict[int, float]:
    """Fused and smoothed ratio of every path that is not furniture."""
    totals: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, text, linked in found:
        total = totals[path]
        total[0] += 1
        total[1] += max(len(text) - linked, 0)
        total[2] += len(PUNCTUATION.findall(text)) if 2 * linked < len(text) else 0
    ratio = {path: (length / n * (1 + marks / n)) ** 0.5 * (ARTICLE_WEIGHT if paths.article[path] else 1)
             for path, (n, length, marks) in totals.items()}
    line = [ratio[path] for path, _, _ in found]
    smooth: dict[int, list[float]] = defaultdict(list)
    for i, (path, _, _) in enumerate(found):
        around = [line[k] for k in (i - 1, i + 1) if 0 <= k < len(line)]
        smooth[path].append((2 * line[i] + sum(around)) / (2 + len(around)))
    return {path: min(ratio[path], sum(values) / len(values)) for path, values in smooth.items()}


def main_text(page: str) -> str:
    paths, found = blocks(page)
    found = [block for block in found if not paths.furniture[block[0]]]
    if not found:
        return ""
    scores = path_scores(paths, found)
    best = max(scores.values())
    chosen = {path for path, score in scores.items() if score > 0 and score >= THRESHOLD * best}
    top = max(scores, key=lambda path: (scores[path], -path))
    holder = paths.parent[top]
    within = {path: _below(paths, path, holder) for path in scores}
    whole_page = paths.tag[holder] in ("", "html", "body")
    kept = []
    for path, text, linked in found:
        # Inside the article a linked heading or list item is content; elsewhere it is navigation.
        links = 2 * linked > len(text) and not (paths.article[path] and paths.article[top])
        if within[path] and not links and (path in chosen or not whole_page or paths.tag[path] in TEXT_TAGS) \
                or path in chosen and paths.article[path] == paths.article[top] and not links:
            kept.append(text)
    return "\n".join(kept)


def _below(paths: Paths, path: int, holder: int) -> bool:
    while path > holder:
        path = paths.parent[path]
    return path == holder


def extract_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, with its main text."""
    named = pages.select(*keep, F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) if page else "" for page in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return named.mapInArrow(extract, named.select(*keep, F.lit("").alias("text")).schema)
