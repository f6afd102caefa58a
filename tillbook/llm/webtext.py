"""The main text of web pages, by two passes over their blocks.

A block is the text between two block-level tags.  The first pass decides what
is clear: parts that the markup names (menus, footers, adverts, comments), text
that is mostly links, and long text with or without common function words.  In
the second pass, short and unclear blocks take the label of the nearest decided
one.  Where a page marks its article, the bounds of the article count as
content, so short paragraphs at its ends stay.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import with_text_columns

#: Function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be but by can for from had has have he her his if in is it its not of on
    one or she so that the their there they this to was we were what when which who will with would you
    au aux ce cette dans des du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa
    se ses son sont sur un une vous
    aber als auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach
    nicht noch oder sich sie sind über und von vor war wie wir zu zum zur
    al como con cuando de del el ella ellos era esta este ha hay las lo los más muy no nos para pero por se ser
    si sin sobre son su sus también un una y ya
""".split())

#: Elements that never hold the main text, and elements that do, best first.
OUTSIDE = frozenset("nav footer aside form object svg canvas select button dialog menu".split())
ROOTS = {"article": 2, "main": 1}
#: Words in ``class``, ``id`` or ``role`` that name a part beside the main text.
NAMED = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
                     complementary consent contentinfo cookie cookies disqus footer menu nav navbar navigation
                     newsletter notice popup promo related reply replies respond share sidebar signup social sponsor
                     sponsored subscribe widget""".split())
#: Elements that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
                      figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
                      p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words of a long block, the least share of function words in running text, and
#: the share of characters in links from which a block is a list of links.
LONG, STOPS, LINKS = 12, 0.1, 0.5

#: Elements whose content is text up to their end tag, tags in it included.
RAW = frozenset("script style title textarea noscript iframe template".split())

_LETTERS = re.compile(r"[^\W\d_]+")
#: A comment, the start of a tag with its slash and name, or other markup.
_MARKUP = re.compile(r"<(?:(!--)|(/?)([A-Za-z][^\s/>]*)|[!?/])")
#: The rest of a tag; a quoted value may hold the character that ends tags.
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s=/>])", re.IGNORECASE)


class _Page:
    """Collects ``(text, characters in links, level)`` of the blocks outside named
    parts; the level says whether an article or main element holds the block."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        #: Open elements with their role, and how many there are of each.
        self.open: list[tuple[str, str]] = []
        self.names: dict[str, int] = {}
        self.roles = {"outside": 0, "article": 0, "main": 0, "a": 0, "": 0}
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        """Takes the page apart from left to right; it may end anywhere."""
        at = 0
        while markup := _MARKUP.search(html, at):
            self.add_text(html[at:markup.start()])
            comment, slash, name = markup.groups()
            if comment:
                at = html.find("-->", markup.end()) + 3
                if at < 3:
                    return
                continue
            rest = _REST.match(html, markup.end())
            # An open quote reaches to the end of the page: take the tag without it.
            at = rest.end() if rest else html.find(">", markup.end()) + 1
            if not at:
                return
            tag = (name or "").lower()
            if slash:
                self.end_tag(tag)
            elif tag in RAW:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                if not end:
                    return
                at = end.start()
            elif tag:
                self.start_tag(tag, html[markup.end():at])
        self.add_text(html[at:])

    def add_text(self, text: str) -> None:
        if text and not self.roles["outside"]:
            text = unescape(text)
            self.parts.append(text)
            if self.roles["a"]:
                self.linked += len("".join(text.split()))

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            level = max((n for name, n in ROOTS.items() if self.roles[name]), default=0)
            self.blocks.append((text, self.linked, level))
        self.parts, self.linked = [], 0

    def close_to(self, tag: str) -> None:
        """Close the last open ``tag`` and everything in it."""
        while self.names.get(tag):
            name, role = self.open.pop()
            self.names[name] -= 1
            self.roles[role] -= 1
            if name == tag:
                break

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            # A paragraph ends where the next block begins.
            self.close_to("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        role = tag if tag in ROOTS or tag == "a" else ""
        # Only a header outside the article belongs to the site.
        if tag in OUTSIDE or (tag == "header" and not self.roles["article"]):
            role = "outside"
        elif attributes != ">" and tag not in ("html", "body"):
            named = {w for value in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
            if named & NAMED or _HIDDEN.search(attributes):
                role = "outside"
        self.open.append((tag, role))
        self.names[tag] = self.names.get(tag, 0) + 1
        self.roles[role] += 1

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close_to(tag)


def first_label(text: str, linked: int, marked: bool) -> bool | None:
    """Whether a block is content, or None where its text alone does not tell.

    ``marked``: the markup says that the block belongs to the article, so a lack of
    function words (in tables, code or other languages) proves nothing."""
    if linked > LINKS * len(text.replace(" ", "")):
        return False
    words = _LETTERS.findall(text.lower())
    if len(words) < LONG:
        return None
    if sum(w in STOP_WORDS for w in words) >= STOPS * len(words):
        return True
    return None if marked else False


def final_labels(labels: list[bool | None], bounds: bool) -> list[bool]:
    """``labels`` where undecided blocks take the label of the nearest decided one,
    content if two are as near. ``bounds`` is the label before and after all."""
    def distances(row: list[bool | None]) -> list[tuple[int, bool]]:
        out, far, last = [], 0, bounds
        for label in row:
            far, last = (far + 1, last) if label is None else (0, label)
            out.append((far, last))
        return out

    before, after = distances(labels), distances(labels[::-1])[::-1]
    return [one[1] if one[0] < two[0] else two[1] if two[0] < one[0] else one[1] or two[1]
            for one, two in zip(before, after, strict=True)]


def main_text(html: str) -> str:
    """The content blocks of a page in order, joined by newlines."""
    page = _Page(html)
    root = max((level for _, _, level in page.blocks), default=0)
    blocks = [(text, linked) for text, linked, level in page.blocks if level == root]
    labels = final_labels([first_label(*b, marked=root > 0) for b in blocks], bounds=root > 0)
    return "\n".join(text for (text, _), good in zip(blocks, labels, strict=True) if good)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    Character references are decoded and white space in a block becomes one
    space. A page without main text, or a NULL one, has an empty ``text``.
    Repeated rows stay. Pages may end anywhere and leave elements open.
    """
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    found = with_text_columns(rows, "html", lambda part: [list(map(main_text, part))], "text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
