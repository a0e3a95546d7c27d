"""Main text of web pages by tree scoring.

A page is parsed into a tree. Its paragraphs pass points, for their length
and their commas, to the element that holds them and half of that to the next
one up. Points count less the more of an element's text is links. The element
with most points is the article's container; siblings that look like parts of
the article are kept with it.

Menus, scripts and other parts that never belong to an article are known by
their tags and take no part. The words of a class or id, and the form tag, only
raise a doubt, since whole pages lie in forms and articles bear the names of
their topics: such a part is cut if its paragraphs score low as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.tables import limit_batches, read_columns

# A comment, a declaration, or a tag with its slash, name and attributes; the last form takes tags with a stray quote.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noframes noembed iframe xmp".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# A start tag of these ends an open element of the tags named, as far as the element they lie in.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPH_ENDS = {"td", "th", "button", "object", "table"}

DROPPED_TAGS = set(
    "head script style noscript template iframe object embed svg canvas audio video nav footer aside button input select "
    "textarea option dialog menu noframes noembed".split()
)
# Words of a class, id or role that often name parts outside the article.
DOUBTFUL_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promoted promotion related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split()
)
# Those that name reader comments, adverts, newsletters and notices and nothing else. Such parts are never in the article.
CERTAIN_NAMES = set(
    "ads advert adverts advertisement advertising comment comments consent cookies disqus gdpr newsletter sponsored subscribe "
    "subscription".split()
)
# A name after one of these says what a part has, lacks or is filed under, not what it is.
ABOUT = {"has", "with", "no", "without", "hide", "show", "category", "tag", "topic"}
# A name before one of these tells a state of the page.
STATES = {"open", "closed", "enabled", "disabled", "on", "off"}
ARTICLES = {"article", "main"}
PARAGRAPHS = set("p pre blockquote td li dd h1 h2 h3 h4 h5 h6 figcaption".split())

# Part of the best element's points from which a sibling belongs to the article, and the most link text of a kept paragraph beside it.
SIBLING_SHARE = 0.2
MAX_LINKS = 0.3

# What the points of a part with a doubtful name count against those of the rest of the page; it stays if they are more.
NAMED_WEIGHT = 0.25
# Weight of a part with a certain name.
NEVER = 0.0
# A section of an article stays despite its name if its paragraphs have this part of the others' mean points.
SECTION_SHARE = 0.7


# Elements that lie deeper than this are put beside each other, so that a page of unclosed tags is read in one go.
MAX_DEPTH = 500


class Element:
    __slots__ = ("depth", "inside", "links", "paragraph", "parent", "parts", "points", "size", "tag", "weight")

    def __init__(self, tag: str, parent: Element | None, weight: float | None = None):
        self.tag, self.parent = tag, parent
        self.weight = weight  # of its points, if it may lie outside the article
        self.parts: list[Element | str] = []
        self.inside = parent is not None and (parent.inside or tag in ARTICLES)  # in or at an article element
        self.size = self.links = 0  # characters of text, and those in links
        self.points = 0.0
        self.depth = parent.depth + 1 if parent is not None else 0
        # The open paragraph that a new block ends.
        self.paragraph: Element | None = self if tag == "p" else None
        if parent is not None and tag != "p" and tag not in PARAGRAPH_ENDS:
            self.paragraph = parent.paragraph


def _is_dropped(tag: str, attributes: str, inside: bool) -> bool:
    if tag in DROPPED_TAGS or (tag == "header" and not inside):
        return True
    return tag not in ARTICLES and "hidden" in attributes.lower().split()


def _doubt(tag: str, attributes: str) -> float | None:
    """Weight of an element that may lie outside the article by its names or tag; None for others."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    if tag in ARTICLES:  # readers' comments are often marked up as articles of their own
        return NEVER if "comment" in names or "comment-body" in names else None
    weight = 1.0 if tag == "form" else None
    for name in names:
        words = WORDS.findall(name)
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word in DOUBTFUL_NAMES | CERTAIN_NAMES and before not in ABOUT and after not in STATES:
                if word in CERTAIN_NAMES:
                    return NEVER
                weight = NAMED_WEIGHT
    return weight


def parse(page: str) -> Element:
    """Tree of a page's elements and texts, without the parts that their tags rule out."""
    root = here = Element("html", None)
    skipping = 0  # depth inside a dropped part, whose elements are only counted
    skipped: list[str] = []
    at, last = 0, page.rfind(">") + 1  # no tag ends after that
    while found := TOKEN.search(page, at, last):
        if found.start() > at and not skipping:
            here.parts.append(page[at : found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)
        close, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if close:
            if skipping:
                if tag in skipped:
                    while skipped.pop() != tag:
                        pass
                    skipping = len(skipped)
                continue
            node = here
            while node.parent is not None and node.tag != tag:
                node = node.parent
            if node.parent is not None:
                here = node.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if not skipping and tag in ("br", "hr"):
                here.parts.append(" ") if tag == "br" else here.parts.append(Element("hr", here))
            continue
        if skipping:
            if tag == "body" and skipped[0] == "head":
                skipping, skipped = 0, []
            else:
                if not attributes.endswith("/"):
                    skipped.append(tag)
                    skipping += 1
                continue
        if tag in ("html", "body"):
            continue
        here = _parent_for(here, tag)
        if here.depth >= MAX_DEPTH:
            here = here.parent
        if _is_dropped(tag, attributes, here.inside):
            skipped, skipping = [tag], 1
            here.parts.append(Element("hr", here))  # what stands before and after are different blocks
            continue
        child = Element(tag, here, _doubt(tag, attributes))
        here.parts.append(child)
        here = child
    if at < len(page) and not skipping:
        here.parts.append(page[at:])
    return root


def _parent_for(here: Element, tag: str) -> Element:
    """Where a new element goes, after the ends that its tag implies."""
    if tag in INLINE:
        return here
    if here.paragraph is not None:
        here = here.paragraph.parent
    closes, within = ENDS.get(tag, (set(), set()))
    node = here
    while closes and node.parent is not None and node.tag not in within:
        if node.tag in closes:
            return node.parent
        node = node.parent
    return here


def _in_order(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(p for p in reversed(node.parts) if isinstance(p, Element))
    return found


def _measure(elements: list[Element]) -> None:
    """Set the text size of every element, and how much of it is links."""
    for node in elements:
        node.size = node.links = 0
    for node in reversed(elements):
        node.size += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.links = node.size
        if node.parent is not None:
            node.parent.size += node.size
            node.parent.links += node.links


def _paragraph_points(node: Element) -> float:
    """Points of a paragraph; 0 for other elements."""
    own = [p for p in node.parts if isinstance(p, str) and not p.isspace()]
    if node.parent is None or not node.size or node.tag in INLINE or not (own or node.tag in PARAGRAPHS):
        return 0.0
    return (1 + sum(p.count(",") for p in own) + min(node.size / 100, 3)) * (1 - node.links / node.size)


def cut_certain(root: Element) -> None:
    """Empty the elements whose names rule them out, but for those that hold an article."""
    elements = _in_order(root)
    holds = {node: node.tag in ARTICLES and node.weight is None for node in elements}
    for node in reversed(elements[1:]):
        holds[node.parent] |= holds[node]
    for node in elements:
        if node.weight == NEVER and not holds[node]:
            node.tag, node.parts = "hr", []


def cut_doubtful(root: Element) -> None:
    """Empty the elements that may lie outside the article and whose paragraphs score low."""
    elements = _in_order(root)
    if all(node.weight is None for node in elements):
        return
    _measure(elements)
    points = {node: _paragraph_points(node) for node in elements}
    doubtful: set[Element] = set()
    for node in elements:
        if node.weight in (NEVER, NAMED_WEIGHT) or node.parent in doubtful:
            doubtful.add(node)
    plain = [p for node, p in points.items() if p and node not in doubtful]
    held, count = dict(points), {node: int(p > 0) for node, p in points.items()}
    for node in reversed(elements[1:]):
        held[node.parent] += held[node]
        count[node.parent] += count[node]
    for node in elements:
        if not node.weight or held[node] * node.weight > held[root] - held[node]:
            continue
        if node.tag == "section" and node.inside and plain and node.links <= MAX_LINKS * node.size:
            if held[node] * len(plain) >= SECTION_SHARE * sum(plain) * max(count[node], 1):
                continue
        node.tag, node.parts = "hr", []  # what stands before and after are different blocks


def score(root: Element) -> list[Element]:
    """Give every element its text size and points; return all elements in page order."""
    elements = _in_order(root)
    _measure(elements)
    for node in elements:
        points = _paragraph_points(node)
        if points:
            node.parent.points += points
            if node.parent.parent is not None:
                node.parent.parent.points += points / 2
    for node in elements:
        if node.size:
            node.points *= 1 - node.links / node.size
    return elements


def article_parts(root: Element) -> list[Element]:
    """The best container, or it and the siblings that belong to the article, in page order."""
    cut_certain(root)
    cut_doubtful(root)
    elements = score(root)
    best = max(elements, key=lambda e: e.points)
    node = best
    while node is not None:
        if node.tag in ARTICLES:
            best = node
        node = node.parent
    if best.parent is None:
        return [best]

    def belongs(part: Element | str) -> bool:
        if part is best:
            return True
        if isinstance(part, str) or not part.size:
            return False
        if part.points >= SIBLING_SHARE * best.points > 0:
            return True
        return part.tag in PARAGRAPHS and part.links <= MAX_LINKS * part.size

    return [p for p in best.parent.parts if belongs(p)]


def blocks(parts: list[Element]) -> list[str]:
    """Texts of the blocks inside ``parts``, with character references decoded and single spaces."""
    found: list[str] = []
    current: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(current)).split())
        if text:
            found.append(text)
        current.clear()

    todo: list[Element | str | None] = list(reversed(parts))
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            current.append(part)
        elif part.tag in INLINE:
            todo.extend(reversed(part.parts))
        else:
            end_block()
            todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return found


def main_text(page: str | None) -> str:
    """The article of a page, one block per line; empty for a null page or one without text."""
    return "\n".join(blocks(article_parts(parse(page)))) if isinstance(page, str) and page else ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (page_id, url, html).

    Null or empty pages give an empty text. Repeated rows are extracted each
    on their own; other columns are not read.
    """
    limit_batches(pages.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) for page in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return extract(read_columns(spark, folder, "pages", "page_id", "url", "html"))
