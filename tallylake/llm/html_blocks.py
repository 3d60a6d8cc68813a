"""Parse an HTML page into visible text blocks, each with its DOM context.

The parser tolerates unclosed and unmatched tags and runs in time linear in the page size.
"""

import re
from collections import Counter
from html import unescape
from itertools import count, takewhile
from typing import NamedTuple
from zlib import crc32

from tallylake.functions.arrow import register_pickle_by_value

# HTML elements grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noembed noframes iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    li ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_STRUCTURAL_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"h1", "td"}
# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words after these in a class name describe a state or topic, e.g. "page-with-sidebar", "tag-ads".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | <!--(?:-?>|.*?(?:-->|\Z))
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# How strongly the markup indicates main content, from weakest to strongest.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class DomContext(NamedTuple):
    """DOM context of a text node. ``slot`` hashes its container path and is stable per layout.

    ``container`` is the innermost container's ID, which distinguishes siblings with the same slot.
    """

    slot: int = 0
    container: int = 0
    mark: int = UNMARKED
    is_furniture: bool = False
    is_headline: bool = False
    is_link: bool = False


class Block(NamedTuple):
    text: str
    slot: int
    container: int
    is_candidate: bool
    is_headline: bool
    is_marked: bool


def _is_not_modifier(word: str) -> bool:
    return word not in _MODIFIER_WORDS


def _build_child_context(
    parent: DomContext, tag: str, attribute_text: str, element_id: int
) -> DomContext:
    """Build the context for an element's children. ``element_id`` is unique within the page."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    split_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    words = [word for name in split_names for word in takewhile(_is_not_modifier, name)]

    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("role") == "article"
    boilerplate_hints = _BOILERPLATE_TAGS & {tag}
    if tag not in ("html", "body", "code", "span", "h1", "h2", "h3", "h4", "h5", "h6"):
        boilerplate_hints |= _BOILERPLATE_KEYWORDS.intersection(words)
    if parent.mark or not {"article", "entry", "post"}.isdisjoint(words):
        boilerplate_hints -= {"header"}
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )

    is_slot = (
        tag in _CONTAINER_TAGS
        and tag != "header"
        or tag in _TEXT_BLOCK_TAGS
        and "class" in attributes
    )
    is_slot |= tag == "td" and not parent.mark
    return DomContext(
        (
            crc32(" ".join([tag, *words]).encode(), parent.slot)
            if is_slot
            else parent.slot
        ),
        element_id if is_slot else parent.container,
        max(parent.mark, IN_MAIN * is_main, IN_ARTICLE * is_article),
        is_hidden or not is_main and (parent.is_furniture or bool(boilerplate_hints)),
        tag == "h1" or parent.is_headline and tag not in _TEXT_BLOCK_TAGS,
        parent.is_link or tag == "a" and "href" in attributes,
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[str, DomContext]] = []
        self.best_mark = UNMARKED
        self._open = [("", DomContext())]
        self._open_counts = Counter()
        self._numbers = count(1)
        self._pieces: list[tuple[str, DomContext]] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
        if tag == self._open[-1][0] and tag in ("a", "dd", "dt", "li", "td", "th"):
            self._close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            ctx = self._open[-1][1]
            if attributes or tag in _STRUCTURAL_TAGS or ctx.is_headline:
                ctx = _build_child_context(ctx, tag, attributes, next(self._numbers))
            if not ctx.is_furniture:
                self.best_mark = max(self.best_mark, ctx.mark)
            self._open.append((tag, ctx))
            self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
        self._close(tag)

    def text(self, raw: str) -> None:
        if raw:
            self._pieces.append((unescape(raw), self._open[-1][1]))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if any(text.strip() and not ctx.is_furniture for text, ctx in fragments):
            fragments = [
                fragment for fragment in fragments if not fragment[1].is_furniture
            ]
        if text := " ".join("".join(text for text, _ in fragments).split()):
            link_chars = sum(
                len(text.strip()) for text, ctx in fragments if ctx.is_link
            )
            ctx = next(ctx for text, ctx in fragments if text.strip())
            self.blocks.append(
                (text, ctx._replace(is_link=3 * link_chars >= 2 * len(text)))
            )

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_counts[tag] else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1


def read_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed.

    A block is a main-text candidate unless it is marked up as boilerplate, lies outside the page's
    marked content, or consists mostly of links and is outside an article.
    """
    parser, pos = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.text(html[pos : match.start()])
        pos, (slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            closing_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                html, pos
            )
            pos = closing_tag.end() if closing_tag else len(html)
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    parser.end_block()

    def is_candidate(ctx: DomContext) -> bool:
        is_content = (
            ctx.mark == parser.best_mark or ctx.is_headline and ctx.mark > UNMARKED
        )
        is_menu = ctx.is_link and not ctx.is_headline and ctx.mark < IN_ARTICLE
        return is_content and not is_menu and not ctx.is_furniture

    return [
        Block(
            text,
            ctx.slot,
            ctx.container,
            is_candidate(ctx),
            ctx.is_headline,
            ctx.mark == IN_ARTICLE,
        )
        for text, ctx in parser.blocks
    ]


register_pickle_by_value(__name__)
