"""Main text of a web page, by scoring the page's tree.

Every paragraph earns points for its length and commas and passes them to its
container, and half of them to the container above.  A container's points are
discounted by the share of its text that is links.  The article is the whole
article or main element around the best container.  Without one, it is the best
container with its siblings that are like it or score well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
CONTAINERS = frozenset(
    "html body main article section div ul ol dl table tbody thead tfoot tr figure details summary address center form fieldset".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas audio video nav footer aside button select "
    "textarea label legend output datalist dialog menu".split()
)
#: Words in a class, id or role that mark an element as something other than the article.
UNWANTED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "footer header masthead breadcrumb breadcrumbs comment comments disqus cookie cookies consent notice notices popup "
    "modal newsletter subscribe share sharing social related recommended widget search login complementary contentinfo".split()
)
#: Those of them whose elements can hold more text, or more articles, than the article that they follow.
FOLLOWING = frozenset("comment comments disqus related recommended".split())
#: A list of links with fewer characters each is a menu; longer ones name sources.
MENU_LINK = 30
#: From this many characters on, a paragraph shows that the article has begun.
LONG = 100
WANTED = frozenset("article main content post entry story text".split())
#: Words beside "header" that make it the header of a text.
TITLED = WANTED | {"page", "title"}
#: Opening one of these ends an open paragraph; table and list items end their like.
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "parent", "dropped", "link", "block", "points", "size", "linked", "links", "names", "last")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent = tag, parent
        self.dropped = dropped or (parent is not None and parent.dropped)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.block = self if parent is None or tag in PARAGRAPHS or tag in CONTAINERS or self.dropped else parent.block
        self.points, self.size, self.linked, self.links = 0.0, 0, 0, int(tag == "a")
        #: Unwanted names, and the position of the last element inside.
        self.names, self.last = names, 0


class PageTree(HTMLParser):
    """Elements in page order and the text blocks (element, text) between block boundaries."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.here = _Element("html", None, False)
        #: Open elements of each tag, so that a stray end tag needs no search.
        self.open_tags = Counter({"html": 1})
        self.elements = [self.here]
        self.blocks: list[tuple[_Element, str]] = []
        self.run: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.blocks.append((self.here.block, text))
            self.run = []

    def _leave(self, element: _Element) -> None:
        """Close ``element`` and all that is open inside it."""
        if element.block is not self.here.block or element.tag in PARAGRAPHS or element.tag in CONTAINERS:
            self._end_block()
        while self.here is not element.parent:
            self.open_tags[self.here.tag] -= 1
            self.here = self.here.parent

    def _open(self, tags: set[str], stop: frozenset[str]) -> _Element | None:
        element = self.here
        if not any(self.open_tags[tag] for tag in tags):
            return None
        while element.parent is not None and element.tag not in stop:
            if element.tag in tags:
                return element
            element = element.parent
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.run.append(" ")
            return
        if tag in ("html", "body") and any(e.tag == tag for e in self.elements[:3]):
            return
        if tag == "body":
            while self.here.parent is not None:
                self._leave(self.here)
        blocky = tag in PARAGRAPHS or tag in CONTAINERS or tag in DROPPED or tag == "header"
        if blocky:
            while (open_one := self._open({"p"}, CONTAINERS)) is not None:
                self._leave(open_one)
            like = ENDS_LIKE.get(tag)
            while like and (open_one := self._open(like, frozenset(("ul", "ol", "dl", "table")))) is not None:
                self._leave(open_one)
            self._end_block()
        unwanted = self._unwanted_names(tag, attrs)
        # What an unwanted block holds decides later whether it goes; inline elements hold no article.
        block = tag in PARAGRAPHS or tag in CONTAINERS
        self.here = _Element(tag, self.here, self._is_dropped(tag, attrs) or (bool(unwanted) and not block), unwanted)
        self.elements.append(self.here)
        self.open_tags[tag] += 1
        names = self._names(attrs) if tag in CONTAINERS else ()
        if tag in ("article", "main") or any(n in WANTED for n in names):
            self.here.points += 25

    def _in_article(self) -> bool:
        return self.open_tags["article"] > 0 or self.open_tags["main"] > 0

    def _names(self, attrs: list[tuple[str, str | None]]) -> list[str]:
        return [w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _NAMES.findall(v)]

    def _unwanted_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if tag in ("html", "body", "article", "main"):
            return frozenset()
        if tag in PARAGRAPHS:
            # A paragraph is named for what it says: one about a share price is no share button.
            classes = (self._names([(k, word)]) for k, v in attrs for word in (v or "").split())
            return frozenset(name for names in classes if names and UNWANTED.issuperset(names) for name in names)
        names = self._names(attrs)
        found = UNWANTED.intersection(names)
        # Some sites put the whole page into one form; a smaller form holds no article.
        if tag == "form":
            found |= {"form"}
        # The header of a post holds its title, that of a site does not.
        if found == {"header"} and (not TITLED.isdisjoint(names) or self._in_article()):
            return frozenset()
        return found

    def _is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag == "header":
            return not self._in_article()
        return any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)

    def handle_endtag(self, tag: str) -> None:
        element = self._open({tag}, frozenset())
        if element is not None:
            self._leave(element)

    def handle_data(self, data: str) -> None:
        if not self.here.dropped:
            self.run.append(data)
            if self.here.link:
                self.here.linked += len(data.strip())


def _share_of_links(element: _Element) -> float:
    return min(1.0, element.linked / element.size) if element.size else 0.0


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _drop_unwanted(page: PageTree) -> None:
    """Drop the elements with unwanted names, except those around the article."""
    if not any(element.names for element in page.elements):
        return
    place = {id(element): i for i, element in enumerate(page.elements)}
    held, long = [0.0] * len(place), set()
    for element, text in page.blocks:
        held[place[id(element)]] += _points(text)
        if element.tag in PARAGRAPHS and len(text) >= LONG:
            long.add(id(element))
    for i in range(len(place) - 1, 0, -1):
        element = page.elements[i]
        element.last = max(element.last, i)
        element.parent.last = max(element.parent.last, element.last)
        held[place[id(element.parent)]] += held[i]
    largest, most = {}, {}
    for i, element in enumerate(page.elements):
        if element.tag in ("article", "main") and not element.dropped and held[i] > most.get(element.tag, 0):
            largest[element.tag], most[element.tag] = i, held[i]
    begun, scope = False, [0] * len(place)
    for i, element in enumerate(page.elements[1:], 1):
        above = place[id(element.parent)]
        scope[i] = above if element.parent.tag in ("article", "main") else scope[above]
        element.dropped = element.dropped or element.parent.dropped
        if element.names and not element.dropped:
            around = any(i < k <= element.last for k in largest.values()) or held[i] > held[scope[i]] / 2
            element.dropped = not around or (begun and not FOLLOWING.isdisjoint(element.names))
        if element.dropped:
            element.linked = 0
        begun = begun or (id(element) in long and not element.dropped)
    page.blocks = [(element, text) for element, text in page.blocks if not element.dropped]


def main_text(html: str | None) -> str:
    """The article's blocks, white space collapsed, joined by line breaks; empty if there is none."""
    if not html:
        return ""
    page = PageTree(html)
    _drop_unwanted(page)
    for element, text in page.blocks:
        points = _points(text)
        element.size += len(text)
        holder = element.parent.block if element.tag in PARAGRAPHS and element.parent else element
        holder.points += points
        if holder.parent is not None:
            holder.parent.block.points += points / 2
    for element in reversed(page.elements):
        if element.parent is not None:
            element.parent.size += element.size
            element.parent.linked += element.linked
            element.parent.links += element.links
    best, most = None, 0.0
    for element in page.elements:
        points = element.points * (1 - _share_of_links(element))
        if element.size and element.tag in CONTAINERS and not element.dropped and points > most:
            best, most = element, points
    if best is None:
        return ""
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    kept = {id(best)}
    for element in page.elements:
        if element.dropped or element.parent is None:
            continue
        menu = element.tag in CONTAINERS and element.links >= 3 and _share_of_links(element) > 0.6
        # An article's own lists of links belong to it.
        if menu and element is not best and best.tag != "article" and element.size < MENU_LINK * element.links:
            continue
        if id(element.parent) in kept:
            kept.add(id(element))
        elif element.parent is best.parent:
            own = element.points * (1 - _share_of_links(element)) >= max(10, most / 5)
            # Another article is a text of its own, but other sections go on with this one.
            part = element.tag in PARAGRAPHS or (element.tag == best.tag and around is None)
            if own or (part and _share_of_links(element) < 0.25):
                kept.add(id(element))
    return "\n".join(text for element, text in page.blocks if id(element) in kept)


def main_text_column(html: Column) -> Column:
    """``main_text`` of an HTML column; null pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the ``keep`` columns, ``text`` and ``n_chars`` (its code points).

    Whatever the page holds, its row stays: null, empty and text-free pages
    give an empty text.  Repeated pages are repeated in the result.
    """
    texts = pages.select(*keep, main_text_column(F.col(html_column)).alias("text"))
    return texts.select(*keep, "text", F.length("text").cast("long").alias("n_chars"))
