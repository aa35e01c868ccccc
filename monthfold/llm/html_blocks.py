"""Parse a web page into text blocks annotated with their position in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | {
    *"address article aside blockquote body caption center dd details dialog div dl dt".split(),
    *"fieldset figcaption figure footer form header hgroup hr html legend li main menu".split(),
    *"nav ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_INVISIBLE_TAGS = {
    *"audio button canvas datalist iframe noembed noframes noscript object script select".split(),
    *"style svg template textarea title video".split(),
}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and ARIA roles that explicitly mark non-article content.
_BOILERPLATE_TAGS = {*"aside dialog footer form header menu nav".split()}
_BOILERPLATE_ROLES = {
    *"alertdialog banner complementary contentinfo dialog menu menubar navigation toolbar".split()
}
# Class and id keywords that suggest boilerplate: CSS jargon (strong) and ordinary words (weak).
_ADVERT_WORDS = {*"ad ads adsbygoogle advert advertisement advertising adverts".split()}
_STRONG_BOILERPLATE_WORDS = {
    *"ad ads adsbygoogle advert breadcrumb breadcrumbs comment commentlist comments disqus".split(),
    *"footer masthead menubar nav navbar pagination popup sidebar signup topbar".split(),
}
_WEAK_BOILERPLATE_WORDS = (_ADVERT_WORDS - _STRONG_BOILERPLATE_WORDS) | {
    *"banner consent cookie cookies copyright dialog gdpr menu modal navigation newsletter".split(),
    *"notice pager promo recommended related replies reply respond share sharing social".split(),
    *"sponsor sponsored subscribe toolbar widget".split(),
}
# Keywords that identify an article, and keywords that only describe layout or position.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_LAYOUT_WORDS = _ARTICLE_WORDS | {
    *"alert area articles bar block body bottom box btn button buttons callout card".split(),
    *"component container content cta div embed enabled form gpt icons info inline inner".split(),
    *"item items law left link links list main media message mobile module news overlay".split(),
    *"page panel policy posts primary right section site slot stories teaser text thread".split(),
    *"tools top unit wrap wrapper".split(),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long numeric references can exceed Python's int conversion limit; no code point needs one.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class BoilerplateSignal(IntEnum):
    """How strongly keywords in a class, id or heading suggest that an element is boilerplate."""

    NONE = 0
    SLIGHT = 1
    STRONG = 2


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree.

    `marked` is "article", "header", "furniture" (boilerplate) or None, based on the element's own
    tag and role.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    marked: str | None = None
    suspicion: BoilerplateSignal = BoilerplateSignal.NONE
    unseen: bool = False
    in_link: bool = False
    depth: int = 0
    block_depth: int = 0


@dataclass(slots=True)
class Block:
    """A run of text in `element`. `box` is the nearest block-level element at or above it.

    `steps` is the tree distance from the previous block: the number of elements exited or entered.
    """

    text: str
    link_share: float
    element: Element
    box: Element
    steps: int


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return visible text blocks in document order, and all elements, parents before children."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.elements = [], [Element("")]
        self._open = [*self.elements]
        self._depths = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._holder = None
        self._shallowest = self._depth_before = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag in tags_to_close:
                self._close_from(block.depth)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        depth = len(self._open)
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        classes = attributes.get("class") or ""
        # An inline ad within a paragraph does not get its own block, so filter it out here.
        is_inline_ad = tag in ("ins", "small", "span") and bool(
            _split_identifiers(classes) & _ADVERT_WORDS
        )
        element = Element(
            tag,
            parent,
            classes,
            _classify_markup(tag, attributes.get("role"), attributes.get("itemprop")),
            _attribute_boilerplate_signal(tag, classes, attributes.get("id")),
            parent.unseen or is_hidden or is_inline_ad or tag in _INVISIBLE_TAGS,
            parent.in_link or (tag == "a" and "href" in attributes),
            depth,
            depth if tag in _BLOCK_TAGS else parent.block_depth,
        )
        self._depths[tag].append(depth)
        self._open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
        if depths := self._depths[tag]:
            element = self._open[depths[-1]]
            # A misnested end tag of a plain inline element does not close the blocks inside it.
            if (
                tag in _BLOCK_TAGS
                or element.unseen
                or element.depth > self._open[-1].block_depth
            ):
                self._close_from(element.depth)
            elif element.marked or tag == "a":
                self.end_block()
                self._close_from(element.depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            # A block contained entirely in one inline element inherits that element's label.
            is_single_element = self._holder in (None, element)
            self._holder = (
                element if is_single_element else self._open[element.block_depth]
            )
            self._linked += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = self._holder.block_depth
            tree_distance = (
                self._depth_before + depth - 2 * min(self._shallowest, depth)
            )
            link_density = min(1.0, self._linked / len(text))
            self.blocks.append(
                Block(
                    text, link_density, self._holder, self._open[depth], tree_distance
                )
            )
            self._shallowest = self._depth_before = depth
        self._parts, self._linked, self._holder = [], 0, None

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        self._shallowest = min(self._shallowest, depth - 1)


def _classify_markup(tag: str, role: str | None, itemprop: str | None) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag == "main" or role == "main" or itemprop == "articleBody":
        return "article"
    if role in _BOILERPLATE_ROLES:
        return "furniture"
    return (
        tag
        if tag in ("article", "header")
        else "furniture" if tag in _BOILERPLATE_TAGS else None
    )


@lru_cache(maxsize=10_000)
def _attribute_boilerplate_signal(
    tag: str, classes: str, identifier: str | None
) -> BoilerplateSignal:
    """Score an element's classes and id, e.g. STRONG for social-links, SLIGHT for social-impact."""

    def score_name(words: frozenset[str], is_class: bool) -> BoilerplateSignal:
        if not (
            keywords := words & (_STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS)
        ):
            return BoilerplateSignal("header" in words and not words & _ARTICLE_WORDS)
        has_topic = any(len(word) > 2 for word in words - keywords - _LAYOUT_WORDS)
        # Ids are often generated from headings, where CSS jargon has its ordinary meaning.
        is_incidental = has_topic and not (
            is_class and words & _STRONG_BOILERPLATE_WORDS
        )
        return BoilerplateSignal.SLIGHT if is_incidental else BoilerplateSignal.STRONG

    if tag in ("html", "body", "main"):
        return BoilerplateSignal.NONE
    class_words = [*map(_split_identifiers, classes.split())]
    # Ignore a heading's id, which is an anchor that repeats its text.
    id_signal = score_name(
        _split_identifiers("" if tag in HEADING_TAGS else identifier or ""),
        is_class=False,
    )
    signal = max(
        [id_signal, *(score_name(words, is_class=True) for words in class_words)]
    )
    # An article class such as entry-content is conflicting evidence, so it caps the signal.
    has_article_class = any(
        len(words) > 1 and words & _ARTICLE_WORDS and words <= _LAYOUT_WORDS
        for words in class_words
    )
    return min(signal, BoilerplateSignal.SLIGHT) if has_article_class else signal


@lru_cache(maxsize=10_000)
def _split_identifiers(names: str) -> frozenset[str]:
    # Skip names such as has-sidebar or tag-social, which describe the article, not an element's role.
    names = re.sub(r"(?<!\S)\S*\b(?:has|with|no|tag|category)[-_]\S+", "", names)
    return frozenset(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names))
