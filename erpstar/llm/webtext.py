"""Main text of web pages by the container that a host's pages agree on.

Each page scores its containers by the text that is theirs and votes for the
best one.  A container is named by its path of tags and classes without
numbers, so pages of one template vote for the same path.  Every page is then
read again and gives the text below its host's winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import stored
from erpstar.llm.urls import url_host

#: Up to so many hosts their winning paths are broadcast, else joined by shuffle.
BROADCAST_HOSTS = 100_000
#: What a path has beyond so many characters is told by a hash.
MAX_PATH = 400

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

TEXTUAL = re.compile(r"p|h[1-6]|li|pre|blockquote|td|dd|dt|figcaption")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph or an open item of their own kind.
ITEMS = frozenset("li dt dd tr td th option".split())
LISTS = ("ul", "ol", "dl", "table")
ASIDE_TAGS = frozenset("nav footer aside button menu".split())
#: Elements that are beside the article unless they wrap the whole page.
FRAME_TAGS = frozenset(("form", "dialog"))
#: Class, id and role words of what is not part of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Elements that hold the article whatever their class names say of the page.
OUTER_TAGS = frozenset("html body main article".split())


@dataclass(slots=True)
class Element:
    """``within`` tells whether it is an article or inside one, ``textual``
    whether it is a paragraph or the like, ``aside`` whether it is beside the
    article, ``named`` whether its own tag or class words say so, and ``head``
    whether an article is likely here."""

    parent: int
    path: str
    within: bool = False
    textual: bool = False
    aside: bool = False
    named: bool = False
    head: bool = False


class Page:
    """Text blocks of a page and the elements they are in.

    ``blocks`` has the element, text and linked characters of each run of text
    between block-level tags.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element(-1, "")]
        self.blocks: list[tuple[int, str, int]] = []
        self.open = [("", 0)]
        # Where in ``open`` each name stands, and the elements that are not inline.
        self.places: dict[str, list[int]] = {}
        self.solid = [0]
        self.text: list[str] = []
        self.linked = 0
        end = 0
        for tag in MARKUP.finditer(html):
            self._add(html[end:tag.start()])
            end = tag.end()
            if tag[3]:
                (self._close if tag[2] else self._start)(tag[3].lower(), tag[4])
        self._add(html[end:])
        self._flush()
        self._judge_names()

    def _judge_names(self) -> None:
        """Settle which elements class words, forms and dialogs put beside the article.

        Words such as "has-navbar" and forms may also wrap the whole page.  An
        element with most of the unlinked text is such a wrapper, unless the page's
        headline or article stands only outside of it, as with long comments.
        """
        size, heads = [0] * len(self.elements), [int(e.head) for e in self.elements]
        for element, text, linked in self.blocks:
            size[element] += max(len(text) - linked, 0)
        for i in range(len(self.elements) - 1, 0, -1):
            size[self.elements[i].parent] += size[i]
            heads[self.elements[i].parent] += heads[i]
        for i, e in enumerate(self.elements[1:], 1):
            wrapper = 2 * size[i] > size[0] and (heads[i] or not heads[0])
            e.aside = e.aside or self.elements[e.parent].aside or e.named and not wrapper

    def _add(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if any(name == "a" for name, _ in self.open[-3:]):
                self.linked += len(text.strip())

    def _enter(self, name: str, element: int) -> None:
        self.places.setdefault(name, []).append(len(self.open))
        if name not in INLINE:
            self.solid.append(len(self.open))
        self.open.append((name, element))

    def _leave(self, place: int) -> None:
        """Close the element at a place and all that are open inside."""
        for name, _ in self.open[place:]:
            self.places[name].pop()
            if name not in INLINE:
                self.solid.pop()
        del self.open[place:]

    def _last(self, name: str) -> int:
        places = self.places.get(name)
        return places[-1] if places else 0

    def _flush(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[self.solid[-1]][1], text, self.linked))
        self.text, self.linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.text.append(" ")
        if name in VOID:
            return
        if name in INLINE:
            self._enter(name, self.open[-1][1])
            return
        self._flush()
        last = self._last(name if name in ITEMS else "p")
        if last and (name not in ITEMS or last > max(map(self._last, LISTS))):
            self._leave(last)
        parent = self.open[-1][1]
        within, aside = self.elements[parent].within, self.elements[parent].aside
        words = " ".join(m.strip("\"'") for m in CLASSES.findall(attributes)).lower() if attributes else ""
        kinds = [re.sub(r"\d+", "", w) for w in words.split()]
        aside = aside or name in ASIDE_TAGS or name == "header" and not within
        named = name in FRAME_TAGS or any(part in ASIDE_WORDS for kind in kinds for part in re.split(r"[-_]+", kind))
        head = name in ("h1", "main", "article") and not aside and not named
        step = ".".join([name, *sorted(k for k in set(kinds) if k)])
        path = f"{self.elements[parent].path}>{step}"
        if len(path) > MAX_PATH:
            path = f"{path[:MAX_PATH]}#{xxhash.xxh3_64_hexdigest(path)}"
        self.elements.append(Element(parent, path, within or "article" in step or "main" in step, bool(TEXTUAL.match(step)),
                                     aside, named and name not in OUTER_TAGS, head))
        self._enter(name, len(self.elements) - 1)

    def _close(self, name: str, _attributes: str) -> None:
        if name not in INLINE:
            self._flush()
        place = self._last(name)
        if place and (name not in INLINE or place > self.solid[-1]):
            self._leave(place)

    def best_path(self) -> str | None:
        """The path of the container with the most text of its own: a block
        counts in full for what holds it, by half for the next one outwards,
        and so on; linked text counts against it."""
        scores: dict[str, float] = {}
        for element, text, linked in self.blocks:
            holder = self.elements[element]
            if holder.aside:
                continue
            worth = float(len(text) - 2 * linked)
            # A paragraph is no container; what stands in it belongs to its parent.
            if holder.textual:
                element = holder.parent
            for _ in range(4):
                if element < 0:
                    break
                element, path = self.elements[element].parent, self.elements[element].path
                scores[path] = scores.get(path, 0) + worth
                worth /= 2
        return max(scores, key=lambda p: (scores[p], p)) if scores else None

    def text_below(self, path: str | None) -> str:
        """The article blocks below elements of the path, one a line."""
        inside = [False] * len(self.elements)
        for i, e in enumerate(self.elements):
            inside[i] = e.path == path or e.parent >= 0 and inside[e.parent]
        return "\n".join(text for element, text, _ in self.blocks
                         if inside[element] and not self.elements[element].aside)


def host_paths(pages: DataFrame) -> DataFrame:
    """``voting_host`` and ``winner``: the container path that most pages of a
    host vote for, of equal ones the last by name.  A URL without a host votes
    under the empty host."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array([Page(h or "").best_path() for h in batch.column(1).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), paths], names=["voting_host", "path"])

    votes = (pages.select(url_host(F.col("url")).alias("voting_host"), "html")
             .mapInArrow(run, "voting_host string, path string").where("path is not null")
             .groupBy("voting_host", "path").count())
    return votes.groupBy("voting_host").agg(F.max(F.struct("count", "path"))["path"].alias("winner"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments: blocks in page order, one a line, white space
    inside them turned into single blanks.  A page without its host's winning
    container gives the text of its own best one.  Null, empty and textless
    pages give an empty text; repeated rows stay.
    """
    winners = stored(host_paths(pages), "host-paths")
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, winner in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                page = Page(html or "")
                texts.append(page.text_below(winner) or page.text_below(page.best_path()))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    given = pages.select(F.col("page_id").cast("long"), "url", "html", url_host(F.col("url")).alias("host"))
    return (given.join(winners, given["host"] == winners["voting_host"], "left")
            .select("page_id", "url", "html", "winner").mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
