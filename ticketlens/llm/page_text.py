"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|svg|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

#: Elements that hold no text of their own and need no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that never belong to the main text.
CHROME = frozenset("nav footer aside form menu dialog button".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer "
                      "login menu modal nav navbar navigation newsletter notice popup promo related search share sharing "
                      "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that mark reader comments.
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that may stand beside those above without changing what they mean, as in "site-footer".
QUALIFIERS = frozenset("area bar block bottom box buttons container content form global inner item left links list main page "
                       "post primary right section site top wrapper".split())
#: How much more an element says about being the main text than a plain one.
ARTICLE = {"article": 8.0, "main": 4.0}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _marks(attrs: str, words: frozenset) -> bool:
    """Whether a class, id or role as a whole says one of the words: "cookie-notice"
    and "left-sidebar" do, "with-sidebar" and "search-term" do not."""
    for value in _NAMES.findall(attrs):
        for name in "".join(value).lower().split():
            parts = set(re.findall("[a-z]+", name))
            if not words.isdisjoint(parts) and parts <= FURNITURE | COMMENTS | QUALIFIERS:
                return True
    return False


@dataclass
class _Element:
    """An open element.  `node` is its tag path, shared by all elements with the
    same path; `named` is the outermost element that its name makes furniture."""
    tag: str
    node: int
    chrome: bool
    named: int | None


@dataclass
class _Block:
    node: int
    chrome: bool
    named: int | None
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _blocks(page: str) -> tuple[list[_Block], list[tuple[int, str]]]:
    """The page's blocks of text in page order, and its tag paths as
    (path of the element around, tag).  Path 0 is the page itself."""
    stack = [_Element("", 0, False, None)]
    paths, known = [(0, "")], {}
    opened: Counter = Counter()
    blocks, fresh = [], True

    def close(upto: int) -> None:
        nonlocal fresh
        fresh |= any(e.tag not in INLINE for e in stack[upto:])
        opened.subtract(e.tag for e in stack[upto:])
        del stack[upto:]

    for place, m in enumerate(_TOKEN.finditer(page)):
        raw, end, name, attrs = m[1], m[2], m[3], m[4]
        if name:
            name = name.lower()
            if end:
                if opened[name] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name))
                continue
            if name in VOID:
                if name == "hr":
                    fresh = True
                elif name == "br" and blocks and not fresh:
                    blocks[-1].text.append(" ")
                continue
            if name not in INLINE:
                fresh = True
                if opened["p"] > 0:
                    at = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag not in INLINE)
                    if stack[at].tag == "p":
                        close(at)
                while stack[-1].tag in ENDS.get(name, ()):
                    close(len(stack) - 1)
            above = stack[-1]
            chrome = above.chrome or name in CHROME or name == "header" and not any(opened[t] > 0 for t in ARTICLE)
            named = above.named
            if name not in ("html", "body", "article", "main") and "=" in attrs:
                chrome |= _marks(attrs, COMMENTS)
                if named is None and _marks(attrs, FURNITURE):
                    named = place
            node = above.node
            if name not in INLINE:
                if (node, name) not in known:
                    known[node, name] = len(paths)
                    paths.append((node, name))
                node = known[node, name]
            stack.append(_Element(name, node, chrome, named))
            opened[name] += 1
        elif raw is None and not m[0].startswith(("<!", "<?", "</")):
            here = stack[-1]
            if fresh and not m[0].isspace():
                blocks.append(_Block(here.node, here.chrome, here.named))
                fresh = False
            if not fresh:
                # An inline piece of furniture inside a block is left out alone.
                if (not here.chrome or blocks[-1].chrome) and here.named == blocks[-1].named:
                    blocks[-1].text.append(m[0])
                if opened["a"] > 0:
                    blocks[-1].linked += len(m[0])
    return blocks, paths


def _readable(page: str) -> tuple[list[tuple[int, str, int]], list[tuple[int, str]]]:
    """(path, text, characters outside links) of the blocks that are no furniture."""
    blocks, paths = _blocks(page)
    in_head = [False] * len(paths)
    for node, (around, tag) in enumerate(paths):
        in_head[node] = in_head[around] or tag == "head"
    found, size = [], Counter()
    for b in blocks:
        text = " ".join(html.unescape("".join(b.text)).split())
        if text and not b.chrome and not in_head[b.node]:
            found.append((b, text))
            size[b.named] += len(text)
    # A name cannot make furniture of the element that holds most of the page's text.
    most = {named for named, n in size.items() if named is None or 2 * n > size.total()}
    return [(b.node, text, max(0, len(text) - b.linked)) for b, text in found if b.named in most], paths


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by an empty line.

    For every root-to-leaf tag path: the mean length of its blocks outside
    links and their punctuation.  A path's ratio is smoothed with that of the
    element around it, so short headings share the weight of the paragraphs
    beside them; paths under half of the page's best element go.  Headings
    right before the chosen text stay with it, unless it has an element of its
    own for articles.  The time grows with the page's length, at any nesting.
    """
    blocks, paths = _readable(page or "")
    ratio: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for node, text, free in blocks:
        own = ratio[node]
        own[0] += free
        own[1] += len(_PUNCTUATION.findall(text))
        own[2] += 1
    article = [0] * len(paths)  # the nearest article element, the path's own included
    for node, (around, tag) in enumerate(paths):
        article[node] = node if tag in ARTICLE else article[around]
    weight: dict[int, float] = defaultdict(float)
    for node, (length, marks, n) in ratio.items():
        fused = length * (1 + marks / n) ** 0.5
        share = {paths[node][0] or node}
        if article[node]:
            share |= {article[node], article[paths[article[node]][0]] or article[node]}
        for element in share:
            weight[element] += fused * ARTICLE.get(paths[element][1], 1.0)
    best = max(weight.values(), default=0.0)
    chosen = [False] * len(paths)
    for node, (around, _) in enumerate(paths):
        chosen[node] = node in weight and weight[node] >= best / 2 or node > 0 and chosen[around]

    kept, after = [], None
    for node, text, _ in reversed(blocks):
        around, tag = paths[node]
        if chosen[node]:
            after = node
        elif after is None or tag not in HEADINGS or article[after] or not _holds(paths, around, after):
            after = None
            continue
        kept.append(text)
    return "\n\n".join(reversed(kept))


def _holds(paths: list[tuple[int, str]], outer: int, inner: int) -> bool:
    """Whether path `inner` lies below path `outer`; a path's number is larger than those above it."""
    while inner > outer:
        inner = paths[inner][0]
    return inner == outer


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """All columns of `pages` but `markup`, and the article as `text` (which
    replaces a column of that name).  A page that is null, empty or without an
    article has the text ''.  Whole pages are read, whatever their length.
    Rows that repeat a page give the same text; an empty table gives an empty
    result."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn("text", extract(F.col(markup).cast("string"))).drop(*({markup} - {"text"}))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, with its length in characters."""
    return (extract_main_text(table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
