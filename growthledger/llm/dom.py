"""Parse HTML into a tree of block elements and visible text nodes, with content and boilerplate flags from the markup."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Deeper blocks are flattened to this depth, as in browsers. Their text is preserved.
MAX_DEPTH = 128

# Block-level elements, void elements, and elements whose content isn't rendered as prose.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)

# Inline elements that mark up text within a sentence.
PHRASE_TAGS = frozenset("a abbr b cite em i mark q span strong u".split())

# Maps a start tag to the open elements it implicitly closes. Every block element closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "caption", "td", "th", "tr"},
    **dict.fromkeys(
        ["tbody", "tfoot", "thead"],
        {"p", "caption", "td", "th", "tr", "tbody", "tfoot", "thead"},
    ),
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup related replies reply respond share sharing sidebar social
    subscribe toolbar""".split()
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Names such as `has-sidebar`, `comments-open` or `tag-cookies` describe an element's state or topic, not its role.
_MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a run of `text` between two line breaks. `chars` counts the text outside links.

    `headline` says that it is or holds an h1, and `landmark` that it is or holds the declared main content.
    `may_frame` marks furniture of a kind that sites also put around a whole page: a form, or a layout with a sidebar.
    """

    tag: str
    classes: str = ""
    id: str = ""
    text: str = ""
    article: bool = False
    furniture: bool = False
    may_frame: bool = False
    headline: bool = False
    landmark: bool = False
    chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def elements(self) -> Iterator["Node"]:
        """Yield this element and all descendant elements."""
        yield self
        for child in self.children:
            if not child.text:
                yield from child.elements()

    def texts(self) -> Iterator[tuple["Node", "Node"]]:
        """Yield each descendant text node with its parent element, in document order."""
        for child in self.children:
            if child.text:
                yield child, self
            else:
                yield from child.texts()


def parse(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    return builder.finish()


def remove_boilerplate(
    node: Node, page_chars: int, content_found: bool = False
) -> None:
    """Remove elements flagged as boilerplate in place, unless they wrap the main content."""
    content_found = content_found or _has_unmarked_content(node)
    node.children = [
        child
        for child in node.children
        if not child.furniture
        or child.landmark
        or (child.headline and _holds_most_page_text(page_chars, child))
        or (not content_found and _is_layout_container(child))
    ]
    for child in node.children:
        if child.children:
            remove_boilerplate(child, page_chars, content_found)


def _has_unmarked_content(node: Node) -> bool:
    content_children = (child for child in node.children if not child.furniture)
    return any(
        child.article or (child.chars if child.text else _has_unmarked_content(child))
        for child in content_children
    )


def _is_layout_container(node: Node) -> bool:
    """Return whether the element is a possible page wrapper that contains other boilerplate."""
    return node.may_frame and any(
        descendant.furniture for descendant in node.elements() if descendant is not node
    )


def _holds_most_page_text(page_chars: int, node: Node) -> bool:
    is_wrapper = node.tag in ("div", "form", "section")
    return (
        is_wrapper
        and 2 * sum(leaf.chars for leaf, parent in node.texts() if parent.tag != "h1")
        > page_chars
    )


@lru_cache(maxsize=4_096)
def _tokenize_names(names: str) -> frozenset[str]:
    tokenized_names = [
        [word.lower() for word in re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", name)]
        for name in names.split()
    ]
    return frozenset(
        word
        for words in tokenized_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )


class _OpenElement(NamedTuple):
    """An open-element stack entry: the block that receives its text, that block's stack index, and inherited state."""

    tag: str
    block: Node
    block_place: int = 0
    depth: int = 0
    unshown: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_OpenElement("", Node("body"))]
        self._places = defaultdict(list)
        self._run, self._link_chars = [], 0

    def finish(self) -> Node:
        # The unparsed remainder is either text, which is flushed, or truncated markup, which is dropped.
        if not re.match("<[!?/a-zA-Z]", self.rawdata):
            self.close()
        self._close_from(1)
        self._end_run()
        return self._open[0].block

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as HTML does. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unshown:
            self._run.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            if tag != "br":
                self._close_implied(IMPLIED_END_TAGS.get(tag, {"p"}))
            if not self._open[-1].unshown:
                self._end_run()
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._places[tag].append(len(self._open))
            self._open.append(
                self._opened(
                    tag, {name: value or "" for name, value in reversed(attrs)}
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._places.get(tag):
            # A misnested formatting end tag, as in `<b><p>one</b> two</p>`, must not close a block.
            if (
                tag in BLOCK_TAGS
                or self._open[stack_indices[-1]].unshown
                or stack_indices[-1] > self._open[-1].block_place
            ):
                self._close_from(stack_indices[-1])
        elif tag in ("br", "p") and not self._open[-1].unshown:
            self._end_run()

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        _, block, block_index, depth, is_hidden, in_link, in_article = self._open[-1]
        classes = attributes.get("class", "")
        element_id = attributes.get("id", "")
        role = attributes.get("role", "").lower()
        # In code blocks, classes such as `comment` are only syntax highlighting. A heading's id just repeats its text.
        use_names = (classes or element_id) and not (
            self._places.get("pre") or self._places.get("code")
        )
        tokens = (
            _tokenize_names(classes if tag in HEADINGS else f"{classes} {element_id}")
            if use_names
            else frozenset()
        )
        if tokens and tag in PHRASE_TAGS:
            # On inline elements, names such as `share-price` or `related-link` mark sentence text, not boilerplate.
            tokens &= ADVERT_WORDS.union(f"{classes} {element_id}".lower().split())
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or not tokens.isdisjoint(BOILERPLATE_WORDS)
        )
        is_boilerplate |= (tag == "header" or "header" in tokens) and not in_article
        is_hidden |= tag in NON_RENDERED_TAGS or (
            bool(attributes) and _is_hidden(attributes)
        )
        if tag not in BLOCK_TAGS:
            return _OpenElement(
                tag,
                block,
                block_index,
                depth,
                is_hidden or is_boilerplate,
                in_link or tag == "a",
                in_article,
            )
        if depth == MAX_DEPTH or is_hidden:
            return _OpenElement(
                tag,
                block,
                len(self._open),
                depth,
                is_hidden or is_boilerplate,
                in_link,
                in_article,
            )
        is_main = "main" in (tag, role)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        node = Node(
            tag,
            classes,
            element_id,
            article=is_article,
            furniture=is_boilerplate,
            headline=tag == "h1",
            landmark=is_main,
        )
        node.may_frame = is_boilerplate and (
            tag == "form"
            or (tag == "div" and tokens & BOILERPLATE_WORDS == {"sidebar"})
        )
        return _OpenElement(
            tag,
            node,
            len(self._open),
            depth + 1,
            False,
            in_link,
            in_article or is_article or is_main,
        )

    def _close_implied(self, tags: set[str]) -> None:
        while self._open[
            stack_index := self._open[-1].block_place
        ].tag in tags and not self._is_shielded(stack_index):
            self._close_from(stack_index)

    def _is_shielded(self, stack_index: int) -> bool:
        """Return whether an element such as `noscript` is open above this index. Tags in it can't close outer elements."""
        return self._open[-1].unshown and any(
            self._places[tag][-1:] > [stack_index] for tag in NON_RENDERED_TAGS
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unshown:
                self._end_run()
            closed = self._open.pop()
            self._places[closed.tag].pop()
            node, parent = closed.block, self._open[-1].block
            if node is not parent and (node.children or node.article):
                node.landmark |= node.article and node.headline
                parent.children.append(node)
                parent.chars += node.chars
                parent.headline |= node.headline
                parent.landmark |= node.landmark

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            block = self._open[-1].block
            chars = max(len(text) - self._link_chars, 0)
            block.children.append(Node(TEXT, text=text, chars=chars))
            block.chars += chars
        self._run, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
