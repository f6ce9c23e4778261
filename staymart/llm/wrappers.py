"""Infer a site's wrapper: a union-free regular expression that matches all its pages.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), the current wrapper is aligned with each page in turn and
generalized on every mismatch. A token found on only one side becomes *optional*, recurring tokens become a
*repeated group*, and text that varies becomes a *slot*. Constant text belongs to the template. Two wrappers can
be aligned the same way, so a site can be learned in partitions and the results merged.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import cached_property, lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple
from zlib import crc32

from xxhash import xxh3_64_intdigest

from staymart.llm.html_tree import TEXT, Block

WITNESSES = 4
"""Minimum number of distinct articles whose pages must share a text for it to count as template text."""

MAX_NODES = 2000
"""If a wrapper exceeds this size, the site is relearned without nodes for paths that occur on only one page."""

_RECORD_TAGS = ("div", "li", "article")
_RECORD_WEIGHT = 0.1


class Term(NamedTuple):
    kind: str
    is_optional: bool = False
    is_repeated: bool = False


Pattern = tuple[tuple[Term, ...], ...]
"""A sequence of single terms and multi-term repeated groups. Each kind occurs at most once."""


def infer_pattern(terms: Iterable[Term]) -> Pattern:
    """Infer a pattern from a sequence of terms, collapsing each span of recurring kinds into a repeated group."""
    runs = [list(run) for _, run in groupby(terms, lambda term: term.kind)]
    terms = [
        (
            Term(run[0].kind, all(term.is_optional for term in run), True)
            if run[1:]
            else run[0]
        )
        for run in runs
    ]
    last_index = {term.kind: index for index, term in enumerate(terms)}
    groups, start, end = [], 0, 0
    for index, term in enumerate(terms):
        end = max(end, last_index[term.kind])
        if index == end:
            groups.append(
                _infer_repeated_group(terms[start : end + 1])
                if end > start
                else (term,)
            )
            start = end + 1
    return tuple(groups)


@lru_cache(maxsize=1024)
def generalize(one: Pattern, other: Pattern) -> Pattern:
    """Return a pattern that matches everything either input pattern matches."""
    left = _expand_pattern(one, other)
    right = _expand_pattern(other, one)
    alignment = SequenceMatcher(
        None,
        [term.kind for term in left],
        [term.kind for term in right],
        autojunk=False,
    )
    merged: list[Term] = []
    for opcode, left_start, left_end, right_start, right_end in alignment.get_opcodes():
        left_terms, right_terms = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            merged += [
                Term(*map(max, left_term, right_term))
                for left_term, right_term in zip(left_terms, right_terms)
            ]
        else:
            merged += [
                term._replace(is_optional=True) for term in left_terms + right_terms
            ]
    return infer_pattern(merged)


def _expand_pattern(pattern: Pattern, other: Pattern) -> list[Term]:
    """Flatten ``pattern`` into terms, emitting each repeated group twice so :func:`infer_pattern` detects it again.

    Single terms that belong to a group in ``other`` count as one repetition of that group.
    """
    other_groups = {term.kind: group for group in other if group[1:] for term in group}
    terms: list[Term] = []
    for repeated_group, run in groupby(
        pattern, lambda group: group if group[1:] else other_groups.get(group[0].kind)
    ):
        terms += [term for group in run for term in group] * (
            2 if repeated_group else 1
        )
    return terms


def _infer_repeated_group(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Infer the repeating unit of ``terms``. A kind that is missing from any repetition is optional."""
    by_kind: dict[str, list[Term]] = {}
    for term in terms:
        by_kind.setdefault(term.kind, []).append(term)
    order = {kind: index for index, kind in enumerate(by_kind)}
    n_repeats = 1 + sum(
        order[current.kind] <= order[previous.kind]
        for previous, current in pairwise(terms)
    )
    return tuple(
        Term(
            kind,
            sum(not term.is_optional for term in matches) < n_repeats,
            any(term.is_repeated for term in matches),
        )
        for kind, matches in by_kind.items()
    )


def _remove_kinds(pattern: Pattern, kinds: Container[str]) -> Pattern:
    """Remove ``kinds`` from ``pattern``. If a group is reduced to one term, that term is marked as repeated."""
    groups = []
    for group in pattern:
        remaining = tuple(term for term in group if term.kind not in kinds)
        groups.append(
            (remaining[0]._replace(is_repeated=True),)
            if len(remaining) == 1 < len(group)
            else remaining
        )
    return tuple(filter(None, groups))


def iter_path_hashes(block: Block, path_hash: int = 0) -> Iterator[int]:
    """For each block that a wrapper learns from a page, yield a hash of the kinds on its path from the root."""
    for child in block.children:
        yield (child_hash := _child_path_hash(path_hash, child.kind))
        if not child.is_furniture:
            yield from iter_path_hashes(child, child_hash)


def _child_path_hash(parent_hash: int, kind: str) -> int:
    return xxh3_64_intdigest(f"{parent_hash} {kind}".encode()) >> 1


@dataclass
class Wrapper:
    """A node for one path across a site's pages, holding the ``pattern`` of its children or text slot statistics."""

    pages: int = 0
    pattern: Pattern | None = None
    children: dict[str, Wrapper] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    constants: frozenset[tuple[int, int]] = frozenset()
    """The checksum and length of each text that appears at this path on every page."""
    articles: frozenset[int] = frozenset()
    """Checksums of the longest text on a few of these pages. Duplicates of an article count only once."""
    one_off_prose: float = 0
    """The prose score of children that were pruned because they occur on only one page."""

    @classmethod
    def of(cls, block: Block) -> Wrapper:
        """Build a wrapper from a single page or one of its subtrees."""
        wrapper = cls()
        wrapper.learn(block)
        return wrapper

    def learn(self, page: Block, shared: Container[int] | None = None) -> None:
        """Generalize this wrapper so that it also matches ``page``.

        If given, ``shared`` holds the paths found on multiple pages (see :func:`iter_path_hashes`). Other paths keep
        only their prose score: they cannot hold template text, and their nodes can be rebuilt from the page itself.
        """
        self._learn(
            [page],
            crc32(max((block.text for block in page.walk()), key=len).encode()),
            shared,
            0,
        )

    def merge(self, other: Wrapper) -> None:
        """Generalize this wrapper so that it also matches all pages of ``other``."""
        self._add_texts(other.chars, other.link_chars, other.constants, other.articles)
        self._widen(other.pattern)
        self.pages += other.pages
        self.one_off_prose += other.one_off_prose
        for kind, child in other.children.items():
            self.children.setdefault(kind, Wrapper()).merge(child)

    def size(self) -> int:
        """Count descendant nodes, including boilerplate blocks, which are stored only as terms."""
        return sum(map(len, self.pattern or ())) + sum(
            child.size() for child in self.children.values()
        )

    def is_template(self, text: str) -> bool:
        return (
            len(self.articles) >= WITNESSES
            and bool(self.constants)
            and _signature(text) in self.constants
        )

    def repeats(self, kind: str) -> bool:
        """Return whether children of this kind can occur more than once."""
        return any(
            term.is_repeated or group[1:]
            for group in self.pattern or ()
            for term in group
            if term.kind == kind
        )

    @cached_property
    def prose(self) -> float:
        """The prose score: the number of non-link, non-template characters in this subtree across all pages.

        Record lists, such as comments and teasers, are down-weighted. Cached, so access it only after learning.
        """
        template_chars = (
            self.pages * sum(size for _, size in self.constants)
            if len(self.articles) >= WITNESSES
            else 0
        )
        child_prose = self.one_off_prose + sum(map(self._prose_of, self.children))
        return max(self.chars - self.link_chars - template_chars, 0) + child_prose

    def expression(self) -> str:
        """Format the wrapper as a readable expression, such as ``nav article(h1(#text) p(#text)+) footer?``."""

        def format_term(term: Term) -> str:
            inner = (
                self.children[term.kind].expression()
                if term.kind in self.children
                else ""
            )
            return (
                term.kind
                + (inner and f"({inner})")
                + ("", "?", "+", "*")[term.is_optional + 2 * term.is_repeated]
            )

        groups = [" ".join(map(format_term, group)) for group in self.pattern or ()]
        return " ".join(
            f"({text})+" if group[1:] else text
            for text, group in zip(groups, self.pattern or ())
        )

    def to_json(self) -> str:
        def serialize_node(node: Wrapper) -> list:
            text_stats = (
                node.chars,
                node.link_chars,
                sorted(node.constants),
                sorted(node.articles),
            )
            return [
                node.pages,
                node.pattern,
                node.children,
                *text_stats,
                node.one_off_prose,
            ]

        return json.dumps(self, default=serialize_node, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        def deserialize_node(values: list) -> Wrapper:
            (
                pages,
                pattern,
                children,
                chars,
                link_chars,
                constants,
                articles,
                *one_off_prose,
            ) = values
            pattern = (
                None
                if pattern is None
                else tuple(tuple(map(Term._make, group)) for group in pattern)
            )
            children = {
                kind: deserialize_node(child) for kind, child in children.items()
            }
            text_stats = (
                chars,
                link_chars,
                frozenset(map(tuple, constants)),
                frozenset(articles),
            )
            return cls(pages, pattern, children, *text_stats, *one_off_prose)

        return deserialize_node(json.loads(text))

    def _learn(
        self,
        blocks: Sequence[Block],
        article_hash: int,
        shared: Container[int] | None,
        path_hash: int,
    ) -> None:
        """Update this node with all of one page's ``blocks`` at this path. A boilerplate block is a single token."""
        if blocks[0].tag == TEXT:
            texts = [block.text for block in blocks]
            link_chars = sum(block.link_chars for block in blocks)
            may_be_constant = self.constants or not self.pages
            constants = frozenset(map(_signature, texts if may_be_constant else ()))
            self._add_texts(
                sum(map(len, texts)), link_chars, constants, frozenset([article_hash])
            )
        else:
            by_kind: dict[str, list[Block]] = {}
            for kinds in dict.fromkeys(
                tuple(child.kind for child in block.children) for block in blocks
            ):
                self._widen(infer_pattern(map(Term, kinds)))
            for child in (
                child
                for block in blocks
                for child in block.children
                if not child.is_furniture
            ):
                by_kind.setdefault(child.kind, []).append(child)
            for kind, children in by_kind.items():
                child_hash = 0 if shared is None else _child_path_hash(path_hash, kind)
                # Learn the full subtree under a single-page path so that its prose is weighted like any other.
                child_shared = shared if shared and child_hash in shared else None
                self.children.setdefault(kind, Wrapper())._learn(
                    children, article_hash, child_shared, child_hash
                )
            if shared is not None:
                kinds = {child.kind for block in blocks for child in block.children}
                self._absorb(
                    {
                        kind
                        for kind in kinds
                        if _child_path_hash(path_hash, kind) not in shared
                    }
                )
        self.pages += 1

    def _absorb(self, kinds: set[str]) -> None:
        """Prune the children of these kinds, keeping only their prose score."""
        for kind in sorted(kinds & self.children.keys()):
            self.one_off_prose += self._prose_of(kind)
            del self.children[kind]
        if kinds:
            self.pattern = _remove_kinds(self.pattern, kinds)

    def _prose_of(self, kind: str) -> float:
        return self.children[kind].prose * (_RECORD_WEIGHT if self._lists(kind) else 1)

    def _lists(self, kind: str) -> bool:
        """Return whether children of this kind are records: repeated, multi-field, and not article sections."""
        fields = self.children[kind].children
        is_section = any(name.startswith("h2") for name in fields)
        return (
            len(fields) > 1
            and kind.startswith(_RECORD_TAGS)
            and not is_section
            and self.repeats(kind)
        )

    def _widen(self, pattern: Pattern | None) -> None:
        if pattern is not None and pattern != self.pattern:
            self.pattern = (
                pattern if self.pattern is None else generalize(self.pattern, pattern)
            )

    def _add_texts(
        self, chars: int, link_chars: int, constants: frozenset, articles: frozenset
    ) -> None:
        self.chars += chars
        self.link_chars += link_chars
        self.constants = self.constants & constants if self.pages else constants
        if len(self.articles) < WITNESSES:
            self.articles |= articles


def _signature(text: str) -> tuple[int, int]:
    return crc32(text.encode()), len(text)
