"""Extract visible text lines from an HTML page, along with their DOM context."""

import re
from html import unescape
from typing import NamedTuple

# Tag categories for text extraction: block elements (which end a line), boilerplate elements and void elements.
_TEXT_BLOCKS = set(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_CONTAINERS = set(
    "article body center details div fieldset figure html main section table td th tr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS | _BOILERPLATE_TAGS
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}

# Keywords in a class, id or role attribute that identify boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|masthead|header"
    r"|footer|contentinfo|sidebar|complementary|widget|related|share|social|newsletter|subscribe|cookies?|consent"
    r"|notice|alert|popup|modal|comments?|replies)(?![a-z])"
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/<>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in browsers, elements that nest deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256


class DomContext(NamedTuple):
    """The location of a text node in the DOM.

    ``slot`` is its path of block tags and classes, and ``container`` is that path up to the innermost layout element.
    ``marking`` is 2 inside an article, 1 elsewhere in the main content, and 0 otherwise. ``furniture`` is the tag of
    the enclosing boilerplate element (menu, advert, etc.), or empty if there is none.
    """

    tag: str = ""
    slot: str = ""
    container: str = ""
    marking: int = 0
    furniture: str = ""
    in_link: bool = False


class Line(NamedTuple):
    """A whitespace-normalized line of text, its DOM context, and whether all its words are link text."""

    text: str
    place: DomContext
    only_links: bool


def extract_visible_lines(html: str) -> list[Line]:
    """Return the lines of ``html`` in document order. Malformed markup is parsed leniently and never raises."""
    lines: list[Line] = []
    stack, fragments = [DomContext()], []

    def flush_line() -> None:
        content = [fragment for fragment in fragments if not fragment[1].furniture]
        selected = content if any(text.strip() for text, _ in content) else fragments
        if text := " ".join("".join(text for text, _ in selected).split()):
            context = next(
                context for fragment, context in selected if fragment.strip()
            )
            non_link_text = (
                fragment for fragment, context in selected if not context.in_link
            )
            has_link = any(context.in_link for _, context in selected)
            lines.append(
                Line(
                    text,
                    context,
                    has_link and not any(map(str.isalnum, "".join(non_link_text))),
                )
            )
        fragments.clear()

    parts = _MARKUP.split(html)
    for text, end_slash, name, attrs in zip(
        parts[::5], parts[2::5] + [""], parts[3::5] + ["br"], parts[4::5] + [""]
    ):
        if text:
            fragments.append(
                (_decode_entities(text) if "&" in text else text, stack[-1])
            )
        if not name:
            continue
        tag = name.lower()
        if fragments and (tag in _BLOCKS or tag in ("br", "hr")):
            flush_line()
        if end_slash:
            _close_tag(stack, tag)
        elif tag not in _VOID_TAGS and (tag in _BLOCKS or not attrs.endswith(" /")):
            _open_tag(stack, tag, attrs)
    return lines


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating oversized decimal references that could exceed the digit limit of ``int``."""
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _close_tag(stack: list[DomContext], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
        if tag not in _BLOCKS and stack[depth].tag in _BLOCKS:
            return


def _open_tag(stack: list[DomContext], tag: str, raw_attrs: str) -> None:
    if tag in _BLOCKS:
        parent_block = next(
            (context.tag for context in reversed(stack) if context.tag in _BLOCKS), ""
        )
        if parent_block == "p" or parent_block == tag and tag in _CLOSED_BY_SIBLING:
            _close_tag(stack, parent_block)
    del stack[_MAX_DEPTH:]
    stack.append(_child_context(stack[-1], tag, raw_attrs))


def _child_context(parent: DomContext, tag: str, raw_attrs: str) -> DomContext:
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    role = attrs.get("role", tag)
    boilerplate_tag = parent.furniture
    content_level = (
        2
        if role == "article" or attrs.get("itemprop") == "articlebody"
        else int(role == "main")
    )
    if (
        role == "main"
        or tag in _HEADINGS
        and parent.marking == 2
        and boilerplate_tag == "header"
    ):
        boilerplate_tag = ""
    elif not boilerplate_tag and (
        tag in _BOILERPLATE_TAGS
        or attrs
        and tag not in ("html", "body")
        and _is_boilerplate(attrs)
    ):
        boilerplate_tag = tag
    path = (
        f"{parent.slot}{tag}.{attrs.get('class', '')}/"
        if tag in _BLOCKS
        else parent.slot
    )
    container = path if tag in _CONTAINERS else parent.container
    return DomContext(
        tag,
        path,
        container,
        max(content_level, parent.marking),
        boilerplate_tag,
        parent.in_link or "href" in attrs,
    )


def _is_boilerplate(attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden or marked as boilerplate, ignoring layout classes like ``has-sidebar``."""
    if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", "")):
        return True
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    return any(
        _BOILERPLATE_NAME.search(name) and not name.startswith(("has-", "no-", "with-"))
        for name in names
    )
