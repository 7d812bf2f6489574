"""Parse possibly malformed HTML into a tree of the content a browser would display.

The tag lists follow the parsing and rendering sections of the HTML standard.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PARAGRAPHS = (
    HEADINGS | LISTS | _tag_set("p blockquote pre xmp listing table dl figure hr")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)

_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_PREFORMATTED_TAGS = _tag_set("pre xmp listing textarea")
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_UNRENDERED_TAGS = (_RAW_TEXT_TAGS - _PREFORMATTED_TAGS) | _tag_set(
    "template datalist rp audio video desc"
)
# These tags need no nodes: valid head content is never rendered, and anything else implies body.
_IGNORED_TAGS = _tag_set("html head body colgroup col")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption")
_TABLE_CONTAINER_TAGS = ROW_GROUPS | _tag_set("table tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("caption button object")
_ITEM_SCOPE = _SCOPE | LISTS | _tag_set("dl")
_INLINE_SCOPE = _SCOPE | BLOCKS

# Input types that do not display their value as text.
_NON_TEXT_INPUT_TYPES = _tag_set(
    "hidden password checkbox radio range color file image"
)

# Maps a start tag to (the open tags it implicitly closes, the scope that bounds the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "li": (_tag_set("li"), _ITEM_SCOPE),
    "tr": (_tag_set("tr caption"), _TABLE_SCOPE),
    "table": (_tag_set("table"), _SCOPE),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _ITEM_SCOPE)),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _INLINE_SCOPE)),
    **dict.fromkeys(("option", "optgroup"), (_tag_set("option"), _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(
        (*ROW_GROUPS, "caption"), (ROW_GROUPS | _tag_set("caption"), _TABLE_SCOPE)
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+\d{8,}|&#0{8,}(?=(\d?))")
_CSS_PROPERTY_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|opacity|white-space)\s*:\s*([\w.-]+)"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


@dataclass(slots=True)
class Element:
    """A node whose children are elements and visible text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    block: bool = False
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False


# Placeholder for an element closed before its descendants, so their stack depths stay valid.
_CLOSED_ELEMENT = Element("")


def parse_visible_tree(html: str) -> Element:
    """Parse a page into a tree, inserting implied tags and dropping hidden content."""
    tokens = list(
        _tokenize(html.replace("\r\n", "\n").replace("\0", "").lstrip("\ufeff"))
    )
    stylesheets = (
        text for is_end, tag, _, text in tokens if tag == "style" and not is_end
    )
    builder = _TreeBuilder(_parse_css_rules(stylesheets))
    for is_end, tag, attributes, text in tokens:
        if tag and tag not in _IGNORED_TAGS:
            if is_end and tag != "br":
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if text:
            builder.text(
                text if tag == "xmp" and not is_end else _decode_entities(text)
            )
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Yield ``(is_end, tag, attributes, following_text)`` for each tag."""
    is_end = False
    tag = ""
    attributes = ""
    position = 0
    while True:
        is_raw_text = tag in _RAW_TEXT_TAGS and not is_end
        search_start = (
            _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            if is_raw_text
            else position
        )
        markup = _MARKUP_PATTERN.search(html, search_start)
        yield is_end, tag, attributes, html[position : markup and markup.start()]
        if not markup:
            return
        slash, name, attributes = markup.groups("")
        is_end = bool(slash)
        tag = name.lower()
        position = markup.end()


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Shorten overlong numeric references, which can exceed Python's digit limit for int parsing.
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(lambda match: "&#" if match[1] else "&#0", text)
    )


def _get_control_text(attributes: dict[str, str]) -> str:
    """Return the displayed value of a field or button, falling back to its placeholder."""
    if attributes.get("type", "").lower() in _NON_TEXT_INPUT_TYPES:
        return ""
    return _decode_entities(
        attributes.get("value") or attributes.get("placeholder", "")
    )


def _parse_css_rules(stylesheets: Iterator[str]) -> dict[str, dict[str, str]]:
    """Map each CSS selector to its properties, ignoring rules inside conditional blocks."""
    rules: dict[str, dict[str, str]] = {}
    for stylesheet in stylesheets:
        tokens = re.split("([{}])", _CSS_COMMENT_PATTERN.sub("", stylesheet))
        selectors = []
        for text, brace in zip(tokens[::2], tokens[1::2], strict=False):
            if brace == "{":
                selectors.append(text.rpartition(";")[2])
            elif selectors and (selector_group := selectors.pop()) and not selectors:
                properties = dict(_CSS_PROPERTY_PATTERN.findall(text.lower()))
                for selector in selector_group.split(","):
                    rules.setdefault(selector.strip(), {}).update(properties)
    return {
        selector: properties for selector, properties in rules.items() if properties
    }


class _TreeBuilder:
    def __init__(self, rules: dict[str, dict[str, str]]) -> None:
        self.rules = rules
        self.open = [Element("body", block=True)]
        # Stack depths of open elements by tag, so lookup time does not grow with nesting depth.
        self.depths: dict[str, list[int]] = {}

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self._close_from(len(self.open) - 1)
        if tag in _TABLE_PARTS:
            if not (container_depth := self._find(_TABLE_CONTAINER_TAGS, _TABLE_SCOPE)):
                self.text(" ")
                return
            self._close_from(container_depth + 1)
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")
            elif tag == "tr" and self.open[-1].tag == "table":
                self.start("tbody")

        element = self._styled(tag, raw_attributes)
        if element.displayed:
            self.open[-1].children.append(element)
        if tag == "input" and element.visible:
            element.children.append(_get_control_text(element.attributes))
        foreign_tags = ("svg", "math")
        is_self_closing = raw_attributes.endswith("/") and (
            tag in foreign_tags or self._find(foreign_tags, BLOCKS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE or tag in _UNRENDERED_TAGS:
            if tag == "p" and not self._find(("p",), _SCOPE):
                self.start("p")
            scope = _ITEM_SCOPE if tag == "li" else _SCOPE
            self._close(HEADINGS if tag in HEADINGS else (tag,), scope)
        elif tag in _FORMATTING_TAGS and not self._find((tag,), _INLINE_SCOPE):
            # Close the misnested formatting element but leave the blocks inside it open.
            if depth := self._find((tag,), _SCOPE):
                self._forget(tag)
                self.open[depth] = _CLOSED_ELEMENT
        else:
            self._close((tag,), _INLINE_SCOPE)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.visible and self._shows(parent, ""):
            parent.children.append(text)

    def _styled(self, tag: str, raw_attributes: str) -> Element:
        matches = (
            reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
            if raw_attributes
            else ()
        )
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        style: dict[str, str] = {}
        if self.rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for selector in ("", *classes, f"#{attributes.get('id', '')}"):
                style |= self.rules.get(selector, {}) | self.rules.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            style.update(_CSS_PROPERTY_PATTERN.findall(attributes["style"].lower()))

        parent = self.open[-1]
        hidden_by_default = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = style.get(
            "display",
            "none" if hidden_by_default else "block" if tag in BLOCKS else "inline",
        )
        is_transparent = not style.get("opacity", "1").strip("0.")
        is_hidden = tag in _UNRENDERED_TAGS or display == "none" or is_transparent
        visibility = style.get("visibility", "visible" if parent.visible else "hidden")
        default_white_space = (
            "pre" if parent.preformatted or tag in _PREFORMATTED_TAGS else "normal"
        )
        return Element(
            tag,
            attributes,
            block=not display.startswith(("inline", "contents")),
            displayed=not is_hidden and self._shows(parent, tag),
            visible=visibility not in ("hidden", "collapse"),
            preformatted=style.get("white-space", default_white_space).startswith(
                "pre"
            ),
        )

    @staticmethod
    def _shows(parent: Element, tag: str) -> bool:
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        return parent.displayed and (not is_collapsed or tag == "summary")

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in scope matching ``tags``, or 0."""
        depth = self._innermost(tags)
        if 0 < depth < len(self.open) - 1 and self._innermost(scope) > depth:
            return 0
        return depth

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if tag in self.depths], default=0
        )

    def _close(self, tags: Collection[str], scope: Collection[str]) -> None:
        if depth := self._find(tags, scope):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] is _CLOSED_ELEMENT:
            if (element := self.open.pop()) is not _CLOSED_ELEMENT:
                self._forget(element.tag)

    def _forget(self, tag: str) -> None:
        self.depths[tag].pop()
        if not self.depths[tag]:
            del self.depths[tag]
