"""Parse an HTML page into a simplified DOM tree of layout containers and text leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_DOCUMENT_TAGS = frozenset("body head html".split())

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tokens in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A container with `children`, or a leaf with text `blocks` from adjacent paragraphs and headings.

    `characters` is the total text length, and `in_title` counts the characters inside an `h1`. On leaves, `linked`
    counts the characters inside links. `furniture` flags boilerplate elements.
    """

    tag: str
    label: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    characters: int = 0
    linked: int = 0
    in_title: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace in each block."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [("", Node("", ""))]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked = False, 0
        self._unseen_from = 0

    def finish(self) -> Node:
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._open[0][1]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._parts.append(data)
            self._linked += len(data) if self._in_link else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._unseen_from:
                self._end_block()
            return
        name_tokens, is_hidden = (
            _read_attributes(dict(attrs)) if attrs else (frozenset(), False)
        )
        is_boilerplate = self._is_furniture(tag, name_tokens)
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()

        parent = node = self._open[-1][1]
        if (
            self._unseen_from
            or is_hidden
            or tag in _IGNORED_TAGS
            or (is_boilerplate and tag in _INLINE_TAGS)
        ):
            self._unseen_from = self._unseen_from or len(self._open)
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
            if not self._open_tags[tag]:
                return
        else:
            self._end_block()
            if name_tokens or tag not in _PROSE_TAGS:
                effective_tag = "main" if ("role", "main") in attrs else tag
                node = Node(
                    effective_tag, " ".join([tag, *sorted(name_tokens)]), is_boilerplate
                )
                parent.children.append(node)
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br") and not self._unseen_from:
            self._end_block()

    def _is_furniture(self, tag: str, name_tokens: frozenset[str]) -> bool:
        """Return whether an element is boilerplate. A header inside `article` or `main` is not, as it holds the title."""
        markers = name_tokens & _BOILERPLATE_NAMES | _BOILERPLATE_TAGS & {tag}
        return bool(markers) and not (
            markers == {"header"}
            and (self._open_tags["article"] or self._open_tags["main"])
        )

    def _pop(self) -> str:
        if not self._unseen_from:
            self._end_block()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if self._unseen_from == len(self._open):
            self._unseen_from = 0
        parent = self._open[-1][1]
        if node is not parent:
            self._in_link = False
            parent.characters += node.characters
            parent.in_title += node.in_title
            if not node.children and node.tag not in ("article", "main"):
                parent.children.pop()
        return tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        block = " ".join("".join(self._parts).split())
        link_chars = self._linked
        self._parts, self._linked = [], 0
        if block:
            container = self._open[-1][1]
            if not container.children or not container.children[-1].blocks:
                container.children.append(Node("", "#text"))
            leaf = container.children[-1]
            leaf.blocks.append(block)
            leaf.linked += min(link_chars, len(block))
            for node in (leaf, container):
                node.characters += len(block)
                node.in_title += len(block) if self._open_tags["h1"] else 0


def _read_attributes(attributes: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return the lowercased alphabetic tokens in an element's class, id and role, and whether the element is hidden."""
    raw_names = " ".join(
        [attributes.get(name) or "" for name in ("class", "id", "role")]
    )
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    is_hidden = (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(raw_names))), is_hidden
