"""Extract text blocks and subtree hashes from an HTML page with a lenient single-pass parser."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import xxhash

# Element categories, following the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social"
    " sponsor sponsored subscribe".split()
)
# Words ignored in a class or id, as in "sidebar-left". Other words may change its meaning, as in "market-share".
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inner item left links list"
    " main page panel post posts primary reader right secondary section site slot top unit user widget wrap"
    " wrapper".split()
)
_NAME_WORD_PATTERN = re.compile("[a-z]+")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class PageContext(NamedTuple):
    """A node's context in the page. ``doubted`` is set if its article or a wrapper has a boilerplate-like name."""

    in_main: bool = False
    in_article: bool = False
    doubted: bool = False


class TextBlock(NamedTuple):
    """A block of text. ``prose`` is the number of characters outside links."""

    text: str
    prose: int
    is_title: bool
    place: PageContext


class Subtree(NamedTuple):
    """A block-level element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    digest: int
    first: int
    end: int


class _BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate. Nested article and main elements do not inherit ``HINT``."""

    NONE = 0
    HINT = 1
    FIRM = 2


@dataclass(slots=True)
class _Element:
    tag: str
    place: PageContext
    mark: _BoilerplateLevel
    first_block: int
    block_tag: str
    content: list[bytes]


class Outline:
    """The ``blocks`` and ``subtrees`` of a page, excluding content that its markup identifies as boilerplate.

    A subtree's digest covers its block-level tags and text but not its attributes, which often vary
    between pages. Missing end tags are inferred and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", PageContext(), _BoilerplateLevel.NONE, 0, "", [])]
        self._open_tags = Counter()
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        self._text, self._linked = [unescape(parts[0])], 0
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._open[-1].mark:
                self._text.append(unescape(text))
                self._linked += len(self._text[-1]) if self._open_tags["a"] else 0
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self._end(self._open[-1].block_tag)
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        if is_block and not parent.mark:
            self._end_block()
        elif tag == "br" and not parent.mark:
            self._text.append(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and not is_block):
            return
        block_tag, content = (
            (tag, []) if is_block else (parent.block_tag, parent.content)
        )
        self._open.append(
            _Element(
                tag,
                *_classify_element(tag, attributes, parent),
                len(self.blocks),
                block_tag,
                content,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self._open[-1]
        if element.tag == element.block_tag and not element.mark:
            self._end_block()
            if element.content:
                digest = xxhash.xxh3_64_digest(
                    b"\0".join([element.tag.encode(), *element.content])
                )
                self._open[-2].content.append(digest)
                digest_int = int.from_bytes(digest, signed=True)
                self.subtrees.append(
                    Subtree(digest_int, element.first_block, len(self.blocks))
                )
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1]
            self.blocks.append(
                TextBlock(
                    text,
                    max(len(text) - self._linked, 0),
                    element.block_tag == "h1",
                    element.place,
                )
            )
            element.content.append(text.encode())
        self._text, self._linked = [], 0


def _classify_element(
    tag: str, attributes: str, parent: _Element
) -> tuple[PageContext, _BoilerplateLevel]:
    if parent.mark == _BoilerplateLevel.FIRM and tag != "main":
        return parent.place, parent.mark
    attr_map = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    role, context = attr_map.get("role"), parent.place
    if (
        "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
    ):
        return context, _BoilerplateLevel.FIRM
    if "main" in (tag, role):
        return context._replace(in_main=True, doubted=False), _BoilerplateLevel.NONE
    class_and_id = (
        ""
        if tag in ("html", "body")
        else f"{attr_map.get('class', '')} {attr_map.get('id', '')}"
    )
    boilerplate_words = _extract_boilerplate_words(class_and_id)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not context.in_article)
    )
    # Comment sections are FIRM because they often use <article>. A form is only a HINT, as it may wrap the whole page.
    if (
        is_boilerplate
        or "comment" in boilerplate_words
        or "comments" in boilerplate_words
    ):
        return context, _BoilerplateLevel.FIRM
    level = (
        _BoilerplateLevel.HINT if boilerplate_words or tag == "form" else parent.mark
    )
    if "article" in (tag, role) and not context.in_article:
        return (
            context._replace(in_article=True, doubted=bool(level)),
            _BoilerplateLevel.NONE,
        )
    return context, level


def _extract_boilerplate_words(class_and_id: str) -> set[str]:
    """Return the boilerplate words from class names and ids that contain only boilerplate and layout words."""
    word_sets = (
        set(_NAME_WORD_PATTERN.findall(name)) - _LAYOUT_WORDS
        for name in class_and_id.split()
    )
    return {
        word for words in word_sets if words <= _BOILERPLATE_WORDS for word in words
    }
