"""Parse HTML leniently into a tree of blocks. Inline markup is stripped, and malformed input is accepted."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg object video audio".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo sidebar
    aside complementary widget related notice cookie cookies consent alert dialog modal popup ad ads advert
    advertisement sponsor sponsored promo newsletter subscribe signup login search share social comment comments
    replies""".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """main article section div center p pre blockquote address figure figcaption details summary hgroup fieldset
    ul ol li dl dt dd table caption tr th td""".split()
    )
)
_BREAK_TAGS = frozenset("html head body hr thead tbody tfoot".split())
_LABEL_TAGS = frozenset("span a small ins".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS - {"button", "select", "svg"},
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_DESCRIBES_CONTENT = re.compile(r"(?:has|with|no|tag|category)[-_]")


@dataclass(slots=True)
class Block:
    """A block-level element, or a text node (tag :data:`TEXT`) holding the text between two block boundaries."""

    tag: str
    kind: str
    """Signature used to align blocks across pages: the tag plus its class, id and role names, with digits removed."""
    is_furniture: bool = False
    children: list[Block] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def is_namesake(self, other: Block) -> bool:
        """Return whether both blocks share a tag and a non-empty set of names, ignoring the first-child suffix."""
        return (
            "." in self.kind
            and self.kind.partition(">")[0] == other.kind.partition(">")[0]
        )

    def walk(self) -> Iterator[Block]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack += reversed(block.children)


def parse_page(html: str, max_depth: int = 100) -> Block:
    """Parse HTML into a block tree, dropping scripts, styles and comments and flattening beyond ``max_depth``."""
    root = Block("body", "body")
    stack, open_tags = [("body", root)], Counter()
    text_buffer: list[str] = []
    link_chars, in_link = 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text_buffer and (
            text := b" ".join("".join(text_buffer).encode().split()).decode()
        ):
            stack[-1][1].children.append(
                Block(TEXT, TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    tokens = [
        *_MARKUP.split(_OVERLONG_CHAR_REF.sub("\ufffd", html)),
        None,
        "/",
        "body",
        "",
    ]
    for text, is_end_tag, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text_buffer[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag == "br":
            text_buffer.append(" ")
        elif is_end_tag and open_tags[tag]:
            flush_text()
            while close_element() != tag:
                pass
        elif tag in _BREAK_TAGS or (is_end_tag and tag in _BLOCK_TAGS):
            flush_text()
        elif tag in _BLOCK_TAGS or (
            not is_end_tag and tag in _LABEL_TAGS and not open_tags["pre"]
        ):
            kind, is_boilerplate = _classify_element(tag, attributes)
            if tag in _BLOCK_TAGS or is_boilerplate or open_tags[tag]:
                flush_text()
                while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ()):
                    close_element()
                block = Block(tag, kind, is_boilerplate)
                stack[min(len(stack), max_depth) - 1][1].children.append(block)
                stack.append((tag, block))
                open_tags[tag] += 1
    _refine_classification(root)
    return root


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's kind and whether its markup identifies it as boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    kind, is_boilerplate = _classify_by_names(
        tag, " ".join([values.get(name, "") for name in ("class", "id", "role")])
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return kind, is_boilerplate or is_hidden


@lru_cache(maxsize=4096)
def _classify_by_names(tag: str, all_names: str) -> tuple[str, bool]:
    names = sorted(
        {
            name
            for name in re.sub(r"\d+", "", all_names).split()
            if not _DESCRIBES_CONTENT.match(name)
        }
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
    }
    return ".".join([tag, *names]), tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )


def _refine_classification(root: Block) -> None:
    """Clear the boilerplate flag on page containers, and qualify layout blocks, often unnamed, by their first child."""
    blocks = list(root.walk())
    page_chars = sum(len(block.text) for block in blocks)
    for block in blocks:
        block.is_furniture = block.is_furniture and not _is_page_container(
            block, page_chars
        )
        if block.tag in ("div", "td") and block.children:
            block.kind = f"{block.kind}>{block.children[0].tag}"


def _is_page_container(candidate: Block, page_chars: int) -> bool:
    """Return whether a block flagged as boilerplate actually contains the article, such as a page-wide form."""
    _, *descendants = candidate.walk()
    tags = {block.tag for block in descendants}
    text_ratio = sum(len(block.text) for block in descendants) / max(page_chars, 1)
    if "main" in tags or tags >= {"article", "h1"}:
        return True
    if candidate.tag in _BOILERPLATE_TAGS and candidate.tag != "form":
        return False
    return (
        text_ratio > 0.5
        if "h1" in tags
        else text_ratio > 0.9 and any(block.is_furniture for block in descendants)
    )
