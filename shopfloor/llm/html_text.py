"""Main text of web pages by scoring their element tree.

Each paragraph earns points for its length and its commas and passes them to its ancestors, less to farther ones.  A
container's points are discounted by the share of its text that is links; the best container is kept together with
the siblings that belong to it.  Elements that never hold the article (menus, footers, scripts and the like) take no part.
Forms, and elements whose names speak of adverts, comments and the like, take part only if they turn out to hold the article.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
CONTENT = frozenset(["article", "main"])
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea input iframe object svg canvas dialog menu audio video".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
# Words in class names and ids that mark what is not the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu breadcrumb breadcrumbs "
    "footer masthead comment comments disqus notice notices cookie cookies consent gdpr newsletter subscribe subscription signup login popup modal "
    "share sharing social related recommended widget pagination pager toolbar disclaimer replies".split())
# Words that say nothing about what an element holds.
NEUTRAL_NAMES = frozenset("area bar block body box container content inner item label link links list main message outer section small text title wrap wrapper".split())
# Readers' comments are often longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:(?:readers?|users?|visitors?|post|article)[-_]?)?(?:comments?|disqus|replies)(?![a-z])", re.IGNORECASE)
# Elements that are one piece of running text.
TEXTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li dt dd span b i em strong a".split())
OUTER = frozenset(["#page", "html", "body"])
SENTENCE_ENDS = tuple(".!?\u2026:;\"'\u201d\u2019\u00bb)\u3002\uff01\uff1f")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


def _names(attrs: dict[str, str | None]) -> str:
    return f"{attrs.get('class') or ''} {attrs.get('id') or ''}"


def _is_doubtful(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element looks like one without the article, by its names or as a form.

    One such word is enough for a container.  A paragraph or a smaller piece needs a name of nothing else: ``notice`` or
    ``notice-box``, not ``notice-period``.
    """
    if tag == "form" or (attrs.get("role") or "").lower() == "form":
        return True
    for name in _names(attrs).split():
        words = [x.lower() for x in _NAME_PARTS.findall(name)]
        telling = [x for x in words if x not in NEUTRAL_NAMES] if tag in TEXTS else words
        if telling and (all if tag in TEXTS else any)(x in SKIPPED_NAMES for x in telling):
            return True
    return False


def _worth(text: str, links: int) -> float:
    """A block's points."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))


class _Page(HTMLParser):
    """Elements as parallel lists, in document order, and the blocks of text they hold."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.label = ["#page"], [-1], [""]
        self.open = [0]
        self.number = collections.Counter()  # open elements by tag
        self.skip_from = 0   # depth of the outermost skipped element that is open; 0: none
        self.links = 0       # open <a> elements
        self.doubtful: dict[int, bool] = {}  # whether it is one of comments
        self.content: list[int] = []         # articles and mains whose names raise no doubt
        self.blocks: list[tuple[int, list[tuple[int, str, int]]]] = []
        self.parts: list[tuple[int, str, int]] = []  # element, text, characters within links

    def _flush(self) -> None:
        if self.parts:
            holder = next(i for i in reversed(self.open) if self.tag[i] in BLOCKS or not i)
            self.blocks.append((holder, self.parts))
            self.parts = []

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for i in self.open[depth:]:
            self.links -= self.tag[i] == "a"
            self.number[self.tag[i]] -= 1
        del self.open[depth:]
        if self.skip_from >= depth:
            self.skip_from = 0

    def _depth_of(self, tags: tuple[str, ...], stop: tuple[str, ...]) -> int:
        if not any(self.number[t] for t in tags):
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] in tags:
                return depth
            if self.tag[self.open[depth]] in stop:
                return 0
        return 0

    def _is_skipped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SKIPPED or (attrs.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if tag == "header":
            return not any(self.number[t] for t in CONTENT)
        return tag not in CONTENT and tag not in ("html", "body") and "display:none" in (attrs.get("style") or "").replace(" ", "")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._flush()
            if depth := self._depth_of(("p",), ("td", "th", "button", "object")):
                self._close(depth)  # a block ends an open paragraph
            if tag in ("li", "tr", "dt", "dd") and (depth := self._depth_of((tag,), ("ul", "ol", "dl", "table"))):
                self._close(depth)
        elif tag in ("br", "td", "th"):
            self.handle_data("\n")
        if tag in VOID:
            return
        named = dict(attrs)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.label.append(named.get("class") or "")
        self.open.append(len(self.tag) - 1)
        self.number[tag] += 1
        self.links += tag == "a"
        if not self.skip_from and self._is_skipped(tag, named):
            self.skip_from = len(self.open) - 1
        if not self.skip_from and tag not in ("html", "body"):
            doubtful = _is_doubtful(tag, named)
            if tag in CONTENT:
                self.content += [] if doubtful else [self.open[-1]]
            elif doubtful:
                self.doubtful[self.open[-1]] = bool(COMMENTS.search(_names(named)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
        if depth := self._depth_of((tag,), ()):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.skip_from:
            self.parts.append((self.open[-1], data, len(data) if self.links else 0))

    def close(self) -> None:
        super().close()
        self._flush()

    def _without(self) -> list[bool]:
        """Whether each element lies in a doubtful one that does not hold the article.

        It does with the article or main that has most points, or, unless such a one stands beside it, with more than half of
        the page's points; comments do with all of them only.
        """
        if not self.doubtful:
            return [False] * len(self.tag)
        points = [0.0] * len(self.tag)
        for _, parts in self.blocks:
            if text := "".join(data for _, data, _ in parts).strip():
                each = _worth(text, min(sum(links for _, _, links in parts), len(text))) / sum(len(data) for _, data, _ in parts)
                for i, data, _ in parts:
                    points[i] += each * len(data)
        for i in range(len(points) - 1, 0, -1):
            points[self.parent[i]] += points[i]

        def above(i: int) -> list[int]:
            out = [i]
            while i > 0:
                i = self.parent[i]
                out.append(i)
            return out

        def within(top: int) -> list[bool]:
            out = [i == top for i in range(len(points))]
            for i in range(1, len(points)):
                out[i] = out[i] or out[self.parent[i]]
            return out

        best = [max(own, key=points.__getitem__) for tag in CONTENT if (own := [i for i in self.content if self.tag[i] == tag and points[i]])]
        lifted = {i for b in best for i in above(b)}
        # Each best one with the doubtful element around it, within which it stands beside others.
        around = [(within(b), within(next((i for i in above(b) if i in self.doubtful), 0))) for b in best]
        for i, comments in self.doubtful.items():
            if points[i] > (0.999 if comments else 0.5) * points[0] and all(inside[i] or not beside[i] for inside, beside in around):
                lifted.add(i)
        out = [False] * len(points)
        for i in range(1, len(points)):
            out[i] = out[self.parent[i]] or i in self.doubtful and i not in lifted
        return out

    def texts(self) -> list[tuple[int, str, int]]:
        """Blocks that may belong to the article: holder, text, and characters within links."""
        without, out = self._without(), []
        for holder, parts in self.blocks:
            parts = [p for p in parts if not without[p[0]]]
            if text := " ".join("".join(data for _, data, _ in parts).split()):
                out.append((holder, text, min(sum(links for _, _, links in parts), len(text))))
        return out


def _belongs(page: _Page, i: int, best: int, beside: int, score: list[float], speaks: list[bool]) -> bool:
    """Whether element i, which stands beside the best container or one around it, is a part of the article.

    Headings and paragraphs are, and beside the best container itself also others that hold a sentence, however short.  An
    article element is complete but for what a main element holds beside it.  Nothing at the page's top level belongs but
    headings and paragraphs beside the best container, and containers like it.
    """
    tag, outer = page.tag, page.tag[page.parent[i]] in OUTER
    if beside == best and tag[i] == tag[best] and page.label[i] == page.label[best] and score[i] >= 0.2 * score[best]:
        return True
    if tag[beside] in CONTENT and tag[page.parent[i]] not in CONTENT or outer and beside != best:
        return False
    if tag[i] in ("p", "h1", "h2", "pre", "blockquote"):
        return True
    return beside == best and not outer and tag[best] not in CONTENT and speaks[i]


def main_text(html: str | None) -> str:
    """The article of one page; an empty string if it has none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    blocks = page.texts()
    if not blocks:
        return ""
    n = len(page.tag)
    points, chars, linked, speaks = [0.0] * n, [0] * n, [0] * n, [False] * n
    for holder, text, links in blocks:
        speaks[holder] = speaks[holder] or text.endswith(SENTENCE_ENDS)
        chars[holder] += len(text)
        linked[holder] += links
        worth = _worth(text, links)
        at = page.parent[holder] if page.tag[holder] in ("p", "pre", "li", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") else holder
        share = 1.0
        while at >= 0 and share > 0.1:
            content = page.tag[at] in CONTENT
            points[at] += worth * (1.5 if content else share)
            share = 0.1 if content else share / 2
            at = page.parent[at]
    for i in range(n - 1, 0, -1):
        chars[page.parent[i]] += chars[i]
        linked[page.parent[i]] += linked[i]
        speaks[page.parent[i]] = speaks[page.parent[i]] or speaks[i]
    score = [p * (1 - l / c) if c else 0.0 for p, l, c in zip(points, linked, chars)]
    best = max(range(n), key=score.__getitem__)
    # The containers around the best one, each with the element in it that leads there.
    path, at = {}, best
    while page.tag[at] not in OUTER:
        path[page.parent[at]] = at
        at = page.parent[at]
        if page.tag[at] in CONTENT:
            break
    kept = [False] * n
    for i in range(n):
        around = page.parent[i]
        if i == best or i and kept[around]:
            kept[i] = True
        elif around in path and chars[i] and linked[i] < 0.3 * chars[i]:
            kept[i] = _belongs(page, i, best, path[around], score, speaks)
    return "\n\n".join(text for holder, text, _ in blocks if kept[holder])


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``text`` of each page: its article, blocks joined by an empty line; ``n_chars``: the code points of that.

    Returns one row for each page row with the columns in ``keep`` (all but the page itself, if None); columns named like
    the results are replaced.  Character references are decoded and white space within a block becomes one space.
    Null, empty and article-less pages give an empty text.
    """
    names = [c for c in (keep if keep is not None else pages.columns) if c not in (html, "text", "n_chars")]

    @F.pandas_udf("string")
    def text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for page in pages:
            yield page.map(main_text)

    return pages.select(*names, text(F.coalesce(F.col(html).cast("string"), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
