"""A page as a tree of blocks, without what its markup already marks as no part of an article.

An element is a list of its label and its children, a block of text the text itself. Inline
elements only lend their text to the block around them. Missing end tags are added as browsers do.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
_DROPPED = frozenset("""aside audio button canvas datalist dialog fieldset footer form iframe input label math menu nav noframes noscript object
    optgroup option script search select style svg template textarea title video""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: elements that end an open one of the same row
_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"}}
#: elements that keep such an end from reaching further out
_SCOPES = frozenset("ul ol dl table body article section div".split())
#: words in a class or id, or roles, that mark menus, notices, adverts, comments and the like
_ASIDES = frozenset("""ad ads advert advertisement advertisements adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget widgets""".split())
#: words that say the element only makes room for one of these
_AROUND = frozenset("has layout no page with without".split())
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_KEPT = frozenset(["html", "body", "main", "article"])


def _is_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in _KEPT:
        return False
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id", "role"):
            for parts in (set(map(str.lower, _PARTS.findall(item))) for item in (value or "").split()):
                if parts & _ASIDES and not parts & _AROUND:
                    return True
        if name == "style" and "display:none" in (value or "").replace(" ", "").lower():
            return True
    return False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ["html"]
        self.open = [("html", self.root, False)]  # tag, node, whether it is dropped
        self.texts = []

    def flush(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.open[-1][1].append(text)
        self.texts = []

    def close_to(self, depth: int) -> None:
        if len(self.open) > depth:
            if not self.open[depth][2]:
                self.flush()
            del self.open[depth:]

    def end_row(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.close_to(depth)
            elif self.open[depth][0] in _SCOPES:
                break

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head"):
            return
        if tag in _EMPTY:
            if tag == "hr":
                self.end_row({"p"})
            if not self.open[-1][2]:
                self.flush() if tag == "hr" else self.texts.append(" " if tag == "br" else "")
            return
        if tag in _BLOCKS:
            self.end_row({"p"})
        if tag in _ENDED:
            self.end_row(_ENDED[tag])
        within = self.open[-1][2]
        page_head = tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open)
        dropped = within or page_head or tag in _DROPPED or _is_aside(tag, attrs)
        if dropped:
            if tag in _BLOCKS and not within:
                self.flush()
            self.open.append((tag, self.open[-1][1], True))
        elif tag in _BLOCKS:
            self.flush()
            node = [tag]
            self.open[-1][1].append(node)
            self.open.append((tag, node, False))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self.close_to(depth)

    def parse_marked_section(self, i, report=1):
        """Passes over <![...]> whatever it holds."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.texts.append(data)


def parse(html: str) -> list:
    """The tree of a page; its root is an element without text if nothing is left."""
    builder, last = _Builder(), html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and re.match("[A-Za-z/!]", html[last + 1:last + 2]):
        html = html[:last]  # cut off within a tag
    builder.feed(html)
    builder.close()
    builder.close_to(1)
    builder.flush()
    return builder.root
