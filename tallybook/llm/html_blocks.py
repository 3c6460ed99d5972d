"""Parse possibly malformed HTML into text blocks, each tagged with its page region."""

import re
from collections import defaultdict
from collections.abc import Container
from html import unescape
from itertools import count
from typing import NamedTuple

# Page regions inferred from the markup, from least to most likely to be the main text. FURNITURE is boilerplate.
FURNITURE, PAGE, MAIN, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into text structure and page layout.
TEXT_ELEMENTS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup hr li ol p pre ul".split()
)
LAYOUT_ELEMENTS = frozenset(
    """address article aside caption center details dialog div fieldset footer form header legend main menu nav section
    summary table tbody td tfoot th thead tr""".split()
)
BLOCK_ELEMENTS = TEXT_ELEMENTS | LAYOUT_ELEMENTS | {"html", "head", "body"}
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level start tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Elements that hold boilerplate, and code elements, inside which class names are only syntax highlighting.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
CODE_ELEMENTS = frozenset(("code", "pre"))
# Words that indicate boilerplate anywhere in a class name.
STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments complementary consent
    contentinfo footer masthead nav navbar newsletter pagination popup promo sidebar sponsored subscribe""".split()
)
# Weaker words can also name a topic, as in "market-share", so they indicate boilerplate only alone or with LAYOUT_WORDS.
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    """advertising alert banner cookie cookies copyright dialog disclaimer menu modal navigation notice related replies
    reply share sharing social sponsor toolbar widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form icons inline inner item
    left links list main panel post posts reader right section site stories text top user wrap wrapper""".split()
)
# Exact class, id, role or itemprop names that identify the article or the main region containing it.
ARTICLE_NAMES = frozenset(
    "article article-body article-content entry-content post-body post-content".split()
)
MAIN_NAMES = frozenset("main main-content".split())

_SEMANTIC_ELEMENTS = BOILERPLATE_ELEMENTS | CODE_ELEMENTS | {"article", "main"}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NAME_WORD = re.compile(r"[^\W\d_]+?(?=(?:area|box|list|wrap)?(?![^\W\d_]))")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Names with these prefixes describe an element's layout or topic, not the element itself.
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class MarkupContext(NamedTuple):
    """Context derived from the enclosing elements. Elements are referenced by sequential ID, with 0 meaning none.

    `article` is the nearest enclosing article, and `is_nested` is true if it is inside another. `suspect` is the
    outermost element whose name suggests it may be boilerplate.
    """

    region: int = PAGE
    article: int = 0
    is_nested: bool = False
    suspect: int = 0
    is_code: bool = False


class Block(NamedTuple):
    """Text between block-level tags, with its link density (fraction of text inside links) and element name.

    `container` is the ID of the nearest enclosing layout element, or 0 if there is none.
    """

    text: str
    link_density: float
    element: str
    container: int
    setting: MarkupContext

    @property
    def heading(self) -> int:
        """The heading level from 1 to 6, or 0 if the block is not a heading."""
        return int(self.element[1]) if self.element in HEADINGS else 0


BOILERPLATE_BLOCK = Block("", 0.0, "", 0, MarkupContext(FURNITURE))
# Elements identified only by ARTICLE_NAMES share this ID, so they are treated as a single article.
_NAMED_ARTICLE = -1


class _Element(NamedTuple):
    name: str
    setting: MarkupContext
    container: int
    in_link: bool
    block_depth: int
    number: int


def extract_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Boilerplate is represented by empty placeholder blocks."""
    return _parse_html(html).blocks


def extract_unwrapped_blocks(html: str) -> list[Block]:
    """Like `extract_blocks`, but ancestors of an h1 are not marked as boilerplate by name or for being a form."""
    return _parse_html(html, wrappers=_parse_html(html).around_headlines).blocks


def _parse_html(html: str, wrappers: Container[int] = ()) -> "_BlockReader":
    reader, position = _BlockReader(wrappers), 0
    for markup in _MARKUP.finditer(html):
        reader.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            reader.close(markup["name"].lower())
        elif markup["name"]:
            reader.open(markup["name"].lower(), markup["attributes"])
    reader.add_text(html[position:])
    reader.end_block()
    return reader


def _normalize_names(raw_names: str) -> set[str]:
    return set(
        _CAMEL_CASE_BOUNDARY.sub("-", raw_names).lower().replace("_", "-").split()
    )


def _tokenize_names(names: set[str]) -> list[set[str]]:
    return [
        set(_NAME_WORD.findall(name))
        for name in names
        if not name.startswith(_QUALIFIER_PREFIXES)
    ]


def _resolve_context(
    tag: str,
    attribute_text: str,
    parent: MarkupContext,
    element_id: int,
    is_wrapper: bool,
) -> MarkupContext:
    """Derive an element's markup context from its tag, its attributes and the `parent` context."""
    if tag in ("html", "body"):
        return parent
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE_STYLE.search(attributes.get("style", "")):
        return MarkupContext(FURNITURE)
    # Check for main before inheriting boilerplate: some sites wrap the whole page in a form or a "sidebar" layout.
    if tag == "main" or attributes.get("role") == "main":
        return parent._replace(region=max(parent.region, MAIN), suspect=0)
    holds_content = (tag == "header" and parent.region >= MAIN) or (
        tag == "form" and is_wrapper
    )
    if parent.region == FURNITURE or (
        tag in BOILERPLATE_ELEMENTS and not holds_content
    ):
        return MarkupContext(FURNITURE)
    if parent.is_code or tag in CODE_ELEMENTS:
        return parent._replace(is_code=True)

    classes = _normalize_names(
        " ".join(attributes.get(key, "") for key in ("class", "role", "itemprop"))
    )
    names = (
        classes
        if tag in HEADINGS
        else classes | _normalize_names(attributes.get("id", ""))
    )
    flagged_names = (
        []
        if is_wrapper
        else [words for words in _tokenize_names(names) if words & BOILERPLATE_WORDS]
    )
    has_strong_match = flagged_names and any(
        words & STRONG_BOILERPLATE_WORDS for words in _tokenize_names(classes)
    )
    is_advert = tag == "ins" and any(key.startswith("data-ad") for key in attributes)
    if (
        has_strong_match
        or is_advert
        or any(words - LAYOUT_WORDS <= BOILERPLATE_WORDS for words in flagged_names)
    ):
        return MarkupContext(FURNITURE)
    if tag == "article":
        return MarkupContext(ARTICLE, element_id, is_nested=parent.article > 0)
    if names & ARTICLE_NAMES:
        return parent._replace(
            region=ARTICLE, article=parent.article or _NAMED_ARTICLE, suspect=0
        )
    if names & MAIN_NAMES:
        return parent._replace(region=max(parent.region, MAIN), suspect=0)
    if (
        parent.region == PAGE
        and not is_wrapper
        and any("header" in words for words in _tokenize_names(names))
    ):
        return MarkupContext(FURNITURE)
    return (
        parent._replace(suspect=parent.suspect or element_id)
        if flagged_names
        else parent
    )


class _BlockReader:
    """Builds blocks using a stack of open elements, in constant time per tag even with malformed nesting.

    Elements are assigned sequential IDs as they are opened.
    """

    def __init__(self, wrappers: Container[int]):
        self.blocks: list[Block] = []
        self.around_headlines: set[int] = set()
        self._wrappers = wrappers
        self._open = [_Element("", MarkupContext(), 0, False, 0, 0)]
        self._numbers = count(1)
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_length = 0

    def add_text(self, raw: str) -> None:
        if raw and self._open[-1].setting.region != FURNITURE:
            # Truncate numeric character references: thousands of digits would exceed Python's int conversion limit.
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            if self._open[-1].in_link:
                self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag, context, container, *_ = self._open[self._open[-1].block_depth]
                self.blocks.append(
                    Block(text, self._link_length / len(text), tag, container, context)
                )
            self._pieces, self._link_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_ELEMENTS
        if is_block:
            self.end_block()
            while self._open[self._open[-1].block_depth].name in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._open[-1].block_depth)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        if tag in VOID_ELEMENTS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag == "h1":
            self._note_headline()
        parent = self._open[-1]
        depth = len(self._open)
        element_id = next(self._numbers)
        is_plain = not attributes and tag not in _SEMANTIC_ELEMENTS
        is_wrapper = element_id in self._wrappers
        context = (
            parent.setting
            if is_plain
            else _resolve_context(
                tag, attributes, parent.setting, element_id, is_wrapper
            )
        )
        if is_block and context.region == FURNITURE != parent.setting.region:
            self.blocks.append(BOILERPLATE_BLOCK)
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        container = element_id if tag in LAYOUT_ELEMENTS else parent.container
        self._open.append(
            _Element(
                tag,
                context,
                container,
                in_link,
                depth if is_block else parent.block_depth,
                element_id,
            )
        )
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in BLOCK_ELEMENTS:
            self.end_block()
        # An inline element's end tag never closes a block.
        if depths and (
            tag in BLOCK_ELEMENTS
            or tag in BOILERPLATE_ELEMENTS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _note_headline(self) -> None:
        for element in reversed(self._open):
            if element.number in self.around_headlines:
                break
            self.around_headlines.add(element.number)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().name].pop()
