"""Extract article text from web pages using per-host wrapper induction.

Each task learns partial wrappers from the pages it reads, and these are merged per host in two stages. This handles
skew: a host with a third of all pages is processed by all tasks, without shuffling its HTML. The wrapper then
identifies each page's template text, its menu slots, and the block that holds the host's main content.

Element names that vary between pages would make a wrapper grow with the host's page count. When a wrapper exceeds the
size limit, the host's paths are counted and the wrapper is rebuilt from only those that occur in multiple pages.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.llm.corpus import coalesce_empty
from staymart.llm.html_tree import HEADINGS, TEXT, Block, parse_page
from staymart.llm.workers import rows_to_batches, batches_to_rows, ship_library
from staymart.llm.wrappers import MAX_NODES, WITNESSES, Wrapper, iter_path_hashes
from staymart.operators.joins import broadcast_if_small, join_lookup
from staymart.storage.scratch import checkpoint_with_metrics

_PAGES_PER_BATCH = 2000
_BYTES_PER_SHORT_ROW = 64
_OVERSIZED_MARKER = ""
_MENU_LINK_SHARE = 0.8
_LANDMARK_FACTOR = 5
_ARTICLE_NAME = re.compile(
    r"(?<![a-z>])(?:article|main|content|post|entry|story)(?![a-z])"
)
_PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote", "ul", "ol", "dl", "figure"}

_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "pages": pa.int64(), "wrapper": pa.string()}
)
_PATH_HASH_SCHEMA = pa.schema({"host": pa.string(), "place": pa.int64()})
_ARTICLE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers from ``pages`` (``url``, ``html``). Returns ``host``, ``pages`` (count) and ``wrapper`` (JSON)."""
    ship_library(pages.sparkSession)
    host_pages = pages.select(_extract_host(), "html").where(
        "host != '' AND html IS NOT NULL"
    )
    is_oversized = col("wrapper") == _OVERSIZED_MARKER
    wrappers, metrics = checkpoint_with_metrics(
        _build_host_wrappers(host_pages, MAX_NODES), overgrown=count_if(is_oversized)
    )
    if not metrics["overgrown"]:
        return wrappers
    oversized_hosts = broadcast_if_small(
        wrappers.where(is_oversized).select("host"), metrics["overgrown"]
    )
    host_pages = join_lookup(host_pages, oversized_hosts, ["host"])
    pages_with_paths = _with_host_column(
        host_pages, _find_shared_paths(host_pages)
    ).fillna({"shared": "[]"})
    return wrappers.where(~is_oversized).union(_build_host_wrappers(pages_with_paths))


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Character
    references are decoded, and ASCII whitespace within and between blocks is collapsed to one space. Pass
    ``wrappers`` to reuse those of an earlier crawl; otherwise they are inferred from ``pages``.

    Null or empty HTML produces empty text, and HTML is never truncated, regardless of length or nesting depth. A page
    with a missing or unknown host uses a wrapper built from that page alone. Null ids are preserved. Duplicate rows
    each produce a result and do not cause their article to be classified as template text. Empty input returns no
    rows. Other columns are ignored.
    """
    ship_library(pages.sparkSession)
    wrappers = (
        (infer_wrappers(pages) if wrappers is None else wrappers)
        .where("pages > 1")
        .select("host", "wrapper")
    )
    host_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        _extract_host(),
        coalesce_empty("html").alias("html"),
    )
    joined = _with_host_column(host_pages, wrappers)
    schema = from_arrow_schema(_ARTICLE_SCHEMA)
    articles = joined.mapInArrow(
        lambda batches: rows_to_batches(
            _extract_article_rows(batches), _ARTICLE_SCHEMA, "text"
        ),
        schema,
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def extract_article_text(page: Block, wrapper: Wrapper) -> str:
    """Extract the article text from a single parsed page."""
    get_page_wrapper = cache(lambda: Wrapper.of(page))
    content = _extract_content(
        page,
        wrapper,
        lambda path: reduce(
            lambda node, kind: node.children[kind], path, get_page_wrapper()
        ),
    )
    return " ".join(
        text
        for part in (_select_article_blocks(content) if content else ())
        for text in part.texts()
    )


def _extract_host() -> Column:
    return lower(
        regexp_extract(coalesce_empty("url"), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1)
    ).alias("host")


def _with_host_column(host_pages: DataFrame, host_lookup: DataFrame) -> DataFrame:
    """Left join ``host_lookup`` on ``host`` to add its single string column to ``host_pages``."""
    equivalent_rows = F.sum(
        ceil(octet_length(concat(*host_lookup.columns)) / _BYTES_PER_SHORT_ROW)
    )
    host_lookup, metrics = checkpoint_with_metrics(
        host_lookup, short_rows=equivalent_rows
    )
    return join_lookup(
        host_pages,
        broadcast_if_small(host_lookup, metrics["short_rows"] or 0),
        ["host"],
        "left",
    )


def _build_host_wrappers(
    host_pages: DataFrame, most_nodes: int | None = None
) -> DataFrame:
    """Build one wrapper per host, emitting ``_OVERSIZED_MARKER`` for any that exceeds ``most_nodes``."""

    def apply_stage(df: DataFrame, stage_fn: Callable) -> DataFrame:
        schema = from_arrow_schema(_WRAPPER_SCHEMA)
        return df.mapInArrow(
            lambda batches: rows_to_batches(
                stage_fn(batches, most_nodes), _WRAPPER_SCHEMA, "wrapper"
            ),
            schema,
        )

    fan_in = (
        math.isqrt(
            int(host_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        + 1
    )
    wrappers = apply_stage(host_pages, _learn)
    for partition_keys in (["host", pmod(xxhash64("wrapper"), lit(fan_in))], ["host"]):
        wrappers = apply_stage(
            wrappers.repartition(*partition_keys).sortWithinPartitions(
                "host", "wrapper"
            ),
            _merge,
        )
    return wrappers


def _find_shared_paths(host_pages: DataFrame) -> DataFrame:
    """Return, per ``host``, the path hashes that occur in multiple pages, as a JSON array in ``shared``."""

    def iter_path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in batches_to_rows(batches, "html"):
            yield from (
                {"host": row["host"], "place": path_hash}
                for path_hash in set(iter_path_hashes(parse_page(row["html"])))
            )

    paths = host_pages.mapInArrow(
        lambda batches: rows_to_batches(
            iter_path_rows(batches), _PATH_HASH_SCHEMA, "host"
        ),
        from_arrow_schema(_PATH_HASH_SCHEMA),
    )
    shared_paths = paths.groupBy("host", "place").count().where("count > 1")
    return shared_paths.groupBy("host").agg(
        to_json(collect_list("place")).alias("shared")
    )


def _learn(
    batches: Iterator[pa.RecordBatch], most_nodes: int | None = None
) -> Iterator[dict]:
    """Learn partial wrappers for one partition, flushing every ``_PAGES_PER_BATCH`` pages to bound memory use."""
    load_paths = lru_cache(maxsize=128)(
        lambda paths_json: paths_json and frozenset(json.loads(paths_json))
    )
    for _, rows in groupby(
        enumerate(batches_to_rows(batches, "html")),
        lambda indexed_row: indexed_row[0] // _PAGES_PER_BATCH,
    ):
        wrappers: dict[str, Wrapper | None] = {}
        for _, row in rows:
            if wrapper := wrappers.setdefault(row["host"], Wrapper()):
                wrapper.learn(parse_page(row["html"]), load_paths(row.get("shared")))
                wrappers[row["host"]] = _discard_if_oversized(wrapper, most_nodes)
        yield from (_wrapper_row(host, wrapper) for host, wrapper in wrappers.items())


def _merge(
    batches: Iterator[pa.RecordBatch], most_nodes: int | None = None
) -> Iterator[dict]:
    for host, rows in groupby(
        batches_to_rows(batches, "wrapper"), lambda row: row["host"]
    ):
        merged = Wrapper()
        for row in rows:
            if merged and row["wrapper"] != _OVERSIZED_MARKER:
                merged.merge(Wrapper.from_json(row["wrapper"]))
                merged = _discard_if_oversized(merged, most_nodes)
            else:
                merged = None
        yield _wrapper_row(host, merged)


def _discard_if_oversized(wrapper: Wrapper, most_nodes: int | None) -> Wrapper | None:
    return wrapper if most_nodes is None or wrapper.size() <= most_nodes else None


def _wrapper_row(host: str, wrapper: Wrapper | None) -> dict:
    return {
        "host": host,
        "pages": wrapper and wrapper.pages,
        "wrapper": wrapper.to_json() if wrapper else _OVERSIZED_MARKER,
    }


def _extract_article_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    load_wrapper = lru_cache(maxsize=128)(Wrapper.from_json)
    for row in batches_to_rows(batches, "html"):
        page = parse_page(row["html"])
        wrapper = load_wrapper(row["wrapper"]) if row["wrapper"] else Wrapper.of(page)
        yield {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": extract_article_text(page, wrapper),
        }


@dataclass(slots=True)
class _ContentBlock:
    """A block that contains page-specific text, paired with its wrapper node."""

    block: Block
    wrapper: Wrapper
    parts: list[_ContentBlock]
    marks: set[str]
    """Content types in this block or its descendants: an 'article' container, a 'headline', or other 'text'."""

    def texts(self) -> list[str]:
        return (
            [text for part in self.parts for text in part.texts()]
            if self.parts
            else [self.block.text]
        )

    @property
    def landmarks(self) -> int:
        """Number of landmarks: one for article markup, and one for having both a headline and other text."""
        return ("article" in self.marks) + (self.marks >= {"headline", "text"})

    @property
    def weight(self) -> float:
        """Average amount of prose per page at this wrapper node, boosted for each landmark."""
        return (
            self.wrapper.prose / self.wrapper.pages * _LANDMARK_FACTOR**self.landmarks
        )


def _extract_content(
    block: Block,
    wrapper: Wrapper,
    get_fallback_slot: Callable[[tuple], Wrapper],
    path: tuple = (),
) -> _ContentBlock | None:
    """Strip boilerplate, template text and menu slots from ``block``. Return None if nothing remains.

    If ``wrapper`` has no matching node, ``get_fallback_slot`` looks up the ``path`` of kinds in the page's own wrapper.
    """
    parts = []
    may_be_menu = block.tag not in HEADINGS and (
        block.tag != "p" or wrapper.pages >= WITNESSES
    )
    for child in block.children:
        if child.is_furniture:
            is_article_header = "header" in child.kind and _ARTICLE_NAME.search(
                f"{block.kind} {child.kind}"
            )
            headlines = [
                node
                for node in child.children
                if is_article_header and node.tag == "h1"
            ]
            parts += [
                _extract_content(headline, Wrapper.of(headline), get_fallback_slot)
                for headline in headlines
            ]
            continue
        slot = wrapper.children.get(child.kind) or get_fallback_slot(
            (*path, child.kind)
        )
        if child.tag != TEXT:
            parts.append(
                _extract_content(child, slot, get_fallback_slot, (*path, child.kind))
            )
        elif not slot.is_template(child.text) and not (
            may_be_menu and slot.link_chars > _MENU_LINK_SHARE * slot.chars
        ):
            parts.append(_ContentBlock(child, slot, [], {"text"}))
    parts = [part for part in parts if part]
    marks = (
        {"headline"}
        if block.tag == "h1"
        else set().union(*(part.marks for part in parts))
    )
    if _ARTICLE_NAME.search(block.kind) and block.tag not in _PROSE_TAGS:
        marks.add("article")
    return _ContentBlock(block, wrapper, parts, marks) if parts else None


def _select_article_blocks(region: _ContentBlock) -> list[_ContentBlock]:
    """Select the article by descending into the highest-weight block until it repeats or has paragraph siblings."""
    if region.block.tag == "article" or not region.parts:
        return [region]
    parts = region.parts
    best_index, best = max(
        enumerate(parts), key=lambda indexed_part: indexed_part[1].weight
    )
    is_repeated = (
        region.wrapper.repeats(best.block.kind)
        or best.block.kind not in region.wrapper.children
    )
    is_full_article = best.block.tag in ("article", "main") or best.marks >= {
        "headline",
        "text",
    }

    def is_body_part(part: _ContentBlock) -> bool:
        if (
            is_repeated and part.block.kind == best.block.kind
        ) or part.block.is_namesake(best.block):
            return part.landmarks >= best.landmarks
        is_section = part.block.tag == "section" or (
            part.block.tag == "table" and best.block.tag in _PROSE_TAGS
        )
        return part is best or (
            not is_full_article and (part.block.tag in _PROSE_TAGS or is_section)
        )

    body_indices = [index for index, part in enumerate(parts) if is_body_part(part)]
    headline_indices = [
        index
        for index in range(best_index)
        if "headline" in parts[index].marks - best.marks
    ]
    start = headline_indices[-1] if headline_indices else body_indices[0]
    return (
        parts[start:best_index] + _select_article_blocks(best)
        if body_indices == [best_index]
        else parts[start : body_indices[-1] + 1]
    )
