"""The main text of web pages, found by scoring the tree of their elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object embed canvas audio video "
                   "head title select textarea button datalist map".split())
#: Elements that hold what surrounds an article.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
#: Words that mark such elements, as a whole class or role or together with ``NEUTRAL_WORDS``.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices outbrain pagination popup promo promotion promoted related reply replies share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget "
    "complementary contentinfo search respond recommended".split())
NEUTRAL_WORDS = frozenset("area bar block box bottom button buttons container content inner item items "
                          "left links list main outer page panel posts right section site top wrap "
                          "wrapper".split())
#: Those of them that mark what readers wrote.
READER_WORDS = frozenset("comment comments disqus reply replies respond".split())
#: Elements that end a run of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that lay out a page. Only these are judged by their class, role, links and points.
CONTAINERS = frozenset("article aside center details dialog div fieldset footer form header main menu nav "
                       "ol section table tbody td tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open, up to the nearest element of the second set.
_ENDS = {
    **dict.fromkeys(BLOCKS, (frozenset(["p"]), frozenset(["td", "th", "li", "div", "article"]))),
    "li": (frozenset(["li", "p"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd", "p"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd", "p"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th", "p"]), frozenset(["table"])),
    "td": (frozenset(["td", "th", "p"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th", "p"]), frozenset(["tr", "table"])),
}
# A quote opens a value only behind an equals sign.
_ATTRIBUTES = r"(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+"
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b" + _ATTRIBUTES
    + r">.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(" + _ATTRIBUTES
    + r")>|<[!?/][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?:^|\s)(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")


class Element:
    """An element with its text runs (strings) and child elements in page order."""

    __slots__ = ("name", "parent", "parts", "furniture", "points", "readers", "size", "links",
                 "articles", "titled", "headed", "classes")

    def __init__(self, name: str, parent: Element | None, furniture: bool = False,
                 classes: tuple[str, ...] = ()):
        self.name, self.parent, self.furniture, self.classes = name, parent, furniture, classes
        self.parts: list[str | Element] = []
        self.points = 0.0
        self.readers = self.titled = self.headed = False
        self.size = self.links = self.articles = 0


def _marks(classes: tuple[str, ...]) -> frozenset[str]:
    """The words of classes that mark furniture. ``has-sidebar`` and ``social-history`` do not."""
    found: set[str] = set()
    for name in classes:
        words = set(re.findall(r"[a-z]+", name))
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | NEUTRAL_WORDS:
            found |= words & FURNITURE_WORDS
    return frozenset(found)


def parse(html: str) -> Element:
    """The tree of a page. Missing and stray end tags are accepted, as browsers do; a tag that the
    page ends in is left out."""
    last = html.rfind(">") + 1
    html = html[:last] + _UNFINISHED.split(html[last:], maxsplit=1)[0]
    root = here = Element("html", None)
    opened: Counter[str] = Counter()

    def leave(element: Element) -> Element:
        place = here
        while place is not element.parent:
            opened[place.name] -= 1
            place = place.parent
        return place

    for match in _TOKENS.finditer(html):
        text = match[5]
        if text is not None:
            here.parts.append(text)
            continue
        name = (match[3] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if match[2]:
            place = here if opened[name] else root
            while place.parent and place.name != name:
                if place.name in ("article", "main", "td", "th") and name not in BLOCKS:
                    place = root
                    break
                place = place.parent
            if place.parent:
                here = leave(place)
            continue
        ended, until = _ENDS.get(name, (frozenset(), frozenset()))
        place, found = here, None
        left = sum(opened[other] for other in ended)
        while left and place.name not in until:
            if place.name in ended:
                found = place
                left -= 1
            place = place.parent
        if found:
            here = leave(found)
        classes = tuple("".join(group for groups in _NAMES.findall(match[4])
                                for group in (*groups, " ")).lower().split())
        marks = _marks(classes) if name in CONTAINERS else frozenset()
        child = Element(name, here, name in FURNITURE or name in HIDDEN
                        or bool(marks) and name not in ("article", "main"), classes)
        child.readers = bool(marks & READER_WORDS)
        here.parts.append(child)
        if name not in VOID and not match[4].endswith("/"):
            here = child
            opened[name] += 1
    return root


def _measure(element: Element, linked: bool = False) -> tuple[int, int]:
    """Characters and linked characters of an element. Paragraph-like elements pass points for
    length and commas to their parent and half of them to the next ancestor, less by the share of
    their text that is links."""
    size = links = commas = 0
    stack = [(element, linked)]
    while stack:
        item, inside = stack.pop()
        inside = inside or item.name == "a"
        for part in item.parts:
            if isinstance(part, str):
                length = len(part) if not part.isspace() else 0
                size += length
                links += length * inside
                commas += part.count(",")
            elif not part.furniture and part.name not in BLOCKS:
                stack.append((part, inside))
    if size >= 2 and element.parent:
        points = (1 + commas + min(size / 100, 3)) * (1 - links / size)
        element.parent.points += points
        if element.parent.parent:
            element.parent.parent.points += points / 2
    return size, links


def _walk(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        yield element
        stack.extend(p for p in reversed(element.parts)
                     if not isinstance(p, str) and not p.furniture)


def _add_up(elements: list[Element]) -> None:
    """Sets what each element holds with all below it: characters, those in links, and articles.
    Parents come before their children. What readers wrote counts as nothing; an element with a
    main heading or an article is more than that, whatever its class."""
    for element in elements:
        element.size = sum(len(p) for p in element.parts if isinstance(p, str) and not p.isspace())
        element.links = 0
        element.articles = int(element.name == "main"
                               or element.name == "article" and not element.readers)
        element.titled, element.headed = element.name == "h1", element.name in HEADINGS
    for element in reversed(elements):
        if element.name == "a":
            element.links = element.size
        if element.readers and not element.titled and not element.articles:
            element.size = element.links = 0
        if above := element.parent:
            above.size += element.size
            above.links += element.links
            above.articles += element.articles
            above.titled = above.titled or element.titled
            above.headed = above.headed or element.headed


def _uncover(root: Element) -> list[Element]:
    """Finds wrappers, such as a form around the whole page or a ``has-sidebar`` class, that are
    marked as furniture but hold the text of the page, and takes the mark away.

    Where no article is in sight, these are the elements that hold one or most of the page's text
    outside links. Returns those that hold an article but not most of the text.
    """
    layer, doubtful, counted = [root], [], False
    while layer:
        covered, stack = [], layer
        while stack:
            element = stack.pop()
            if element.name in ("article", "main"):
                return doubtful
            for part in element.parts:
                if not isinstance(part, str):
                    (covered if part.furniture else stack).append(part)
        if covered and not counted:
            everything, stack, counted = [], [root], True
            while stack:
                element = stack.pop()
                everything.append(element)
                stack.extend(p for p in element.parts
                             if not isinstance(p, str) and p.name not in HIDDEN)
            _add_up(everything)
        half = (root.size - root.links) / 2
        layer = [e for e in covered if e.name not in HIDDEN
                 and (e.articles or e.size - e.links > half)]
        for element in layer:
            element.furniture = False
        doubtful += [e for e in layer if e.size - e.links <= half]
    return doubtful


def _blocks(element: Element) -> list[str]:
    """Texts of an element's blocks in page order, without furniture."""
    blocks, run = [], []

    def end() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append(text)

    stack: list = [element]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif item.name == "br":
            run.append(" ")
        elif not item.furniture or item is element:
            block = item.name in BLOCKS
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(item.parts))
    end()
    return blocks


def _belongs(part: Element, beside: Element, best: float) -> bool:
    """Whether an element beside one that holds the article is part of the article too.

    Text does, whatever its length, unless it is mostly links. A container must look like a section:
    by its name, a heading, the same classes as its neighbour, or a fifth of the best points."""
    if 2 * part.links > part.size:
        return beside.name not in CONTAINERS or part.name in HEADINGS or part.name == "p"
    if part.name == "header":
        return part.titled and part.parent.name == "main"
    return part.name not in CONTAINERS or part.name in ("article", "section", "table") or part.headed \
        or part.name == beside.name and part.classes == beside.classes != () \
        or part.points >= max(5.0, best / 5)


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by a blank line; empty if the page has no text.

    The container with the most points, or the ``article`` around it, is the article. On the way
    up from there to ``main`` or to the whole page, what looks like a part of it is kept too.
    """
    root = parse(html or "")
    doubtful = _uncover(root)
    containers = list(_walk(root))
    for element in containers:
        if element.name in BLOCKS and element.name not in ("article", "main") or element is root:
            _measure(element)
    best = max(containers, key=lambda e: e.points)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for element in doubtful:
        element.furniture = element not in path
    _add_up(list(_walk(root)))
    marked = next((e for e in path if e.name in ("article", "main")), None)
    place = marked or best
    while place.parent and place.name != "main":
        above = place.parent
        for part in above.parts:
            if isinstance(part, Element) and part is not place and not part.furniture:
                part.furniture = not _belongs(part, place, best.points)
        if marked:
            above.parts = [part for part in above.parts if isinstance(part, Element)]
        place = above
    return "\n\n".join(_blocks(place))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of each page: the id, the columns in ``keep``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; character references are decoded and white space inside a block
    becomes one space. A NULL or empty page gives an empty text.
    """
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    source = pages.select(F.col(id_col).alias("id"), *kept, F.col(html_col).alias("html"))
    fields = ", ".join(f"{name} {kind}" for name, kind in source.dtypes[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts],
                                             [*batch.schema.names[:-1], "text"])

    found = source.mapInArrow(run, f"{fields}, text string")
    return found.select(F.col("id").alias(id_col),
                        *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)),
                        "text", F.char_length("text").cast("long").alias("n_chars"))
