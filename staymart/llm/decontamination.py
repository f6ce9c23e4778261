"""Find copies of benchmark items in training documents, including edited ones, by seed and extend.

The rare word n-grams of each item are its *seeds*. Wherever a document holds a seed, the passage around it is
joined to the item and aligned with it. An n-gram is rare if the corpus frequencies of its words make it
unlikely to arise by chance. Its own count would not do: that rises with every leaked copy, so the items that
leaked most would lose their seeds.

A rare n-gram is a seed however many items have it. A text under several ids is searched and aligned once. The seeds
of a *phrase* that several texts share are joined once, and only the place where it begins is handed to each text.

Whole texts are never shuffled and the benchmark is never broadcast. Tasks get only a Bloom filter of bounded size
that rules out most words and n-grams; what passes it is joined exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nullif,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from staymart.llm.alignment import MATCH, best_alignment
from staymart.llm.corpus import MAX_DOC_ID, document_key, to_keyed_docs
from staymart.llm.words import WordBatch, find_run_starts
from staymart.llm.workers import balanced_slices, byte_lengths, ship_library
from staymart.operators.joins import join_lookup
from staymart.storage.scratch import checkpoint, checkpoint_with_metrics

_WORD_BYTES = 4
_SECTION_WORDS = 4096
_MAX_BLOOM_FILTER_BITS = 1 << 28
_ALIGNMENT_TYPE = pa.struct(
    {"points": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)

# Leaked copies inflate their own words, above all in a small corpus. A word's share of the corpus is therefore
# believed only up to a few times its share of the benchmark, which is padded with other words in case it is small.
_MOST_EXCESS, _UNSEEN_ITEM_WORDS = 4, 10_000


@dataclass(frozen=True)
class ContaminationConfig:
    """What makes an n-gram a seed, and an alignment a copy.

    A seed has at most ``chance`` of standing at any one place by accident; but each item keeps its ``least_seeds``
    rarest n-grams regardless, and as many of those it shares least with others. A matching word earns 2 points, and a
    changed, added or missing one costs 1. A copy earns the points of ``share`` of its item's words, which a third of
    the words replaced still does. ``enough_words`` suffice for any item, and ``least_words`` are needed if it has them.
    These points alone tell a copy from a prompt template.
    """

    seed_words: int = 3
    chance: float = 1e-8
    least_seeds: int = 8
    share: float = 0.5
    enough_words: int = 13
    least_words: int = 7

    def points_needed(self, item_words: int) -> float:
        return MATCH * min(
            max(self.share * item_words, self.least_words),
            self.enough_words,
            item_words,
        )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of at most 32 MB over 64-bit keys, with one bit for each half of a key."""

    bits: np.ndarray

    @classmethod
    def broadcast(cls, keys: DataFrame, most_keys: int) -> Broadcast[_BloomFilter]:
        size = min(_MAX_BLOOM_FILTER_BITS, 1024 << most_keys.bit_length())
        halves = keys.toDF("key").select(
            explode(array("key", shiftright("key", 32))).alias("half")
        )
        place = pmod("half", lit(size)) + 1
        pieces = halves.groupBy(bitmap_bucket_number(place)).agg(
            bitmap_construct_agg(bitmap_bit_position(place))
        )
        bits = np.zeros(size // 8, np.uint8)
        for number, piece in pieces.collect():
            bits[(number - 1) * len(piece) :][: len(piece)] = np.frombuffer(
                piece, np.uint8
            )[: len(bits)]
        return keys.sparkSession.sparkContext.broadcast(cls(bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        passes = self._is_set(keys)
        passes[passes] = self._is_set(keys[passes] >> np.uint64(32))
        return passes

    def _is_set(self, halves: np.ndarray) -> np.ndarray:
        places = halves.view(np.int64) & (8 * len(self.bits) - 1)
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).view(bool)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The copies of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``), one row per such pair.

    Returns ``doc_id``, ``item_id``, and of their best alignment the ``similarity`` (its share of the points that a
    verbatim copy earns), ``first_word`` and ``end_word``. Words are runs of letters and digits, in lower case.

    Null and empty texts, and those shorter than a seed, match nothing; long ones are searched whole. Null ids are
    reported as such. Repeated rows count once, and of equally good alignments the first is reported. If either
    table is empty there are no rows. Other columns are ignored.
    """
    ids = items.select(_item_key(), col("item_id").cast("bigint")).distinct()
    best = (
        join_lookup(_find_matches(docs, items, evidence), ids, ["item"])
        .groupBy("key", "item_id")
        .agg(
            F.min(
                struct(-col("similarity"), "first_word", "end_word", "similarity")
            ).alias("best")
        )
    )
    doc_id = nullif(col("key.id"), lit(MAX_DOC_ID)).alias("doc_id")
    return best.select(
        doc_id, "item_id", "best.similarity", "best.first_word", "best.end_word"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`benchmark_copies` finds nothing."""
    contaminated = _find_matches(docs, items, evidence).select("key").distinct()
    return to_keyed_docs(docs).join(contaminated, "key", "left_anti").select("doc.*")


def _item_key() -> Column:
    return xxhash64("text").alias("item")


def _find_matches(
    docs: DataFrame, items: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    """All alignments that count as copies: ``key``, ``item``, ``similarity``, ``first_word``, ``end_word``."""
    ship_library(docs.sparkSession)
    length = F.size("hashes")
    items, measured = checkpoint_with_metrics(
        _tokenize_items(items, evidence), words=F.sum(length), longest=F.max(length)
    )
    item_words = measured["words"] or 0
    longest = measured["longest"] or 0
    vocabulary = _BloomFilter.broadcast(items.select(explode("hashes")), item_words)
    seeds = checkpoint(
        _group_seeds_into_phrases(
            checkpoint(
                _select_seed_ngrams(items, _count_words(docs, vocabulary), evidence)
            )
        )
    )
    sieve = _BloomFilter.broadcast(seeds.select("gram"), item_words)
    passages = checkpoint(
        _extract_candidate_passages(docs, sieve, evidence.seed_words, reach=2 * longest)
    )

    # A seed tells where a verbatim copy would begin. Seeds that roughly agree on that make one candidate.
    grams = seeds.select("gram", "phrase", "phrase_place").distinct()
    holders = seeds.select("phrase", "item", "length", "shift").distinct()
    phrases = join_lookup(
        passages.select("key", "offset", inline("hits")), grams, ["gram"]
    )
    phrases = phrases.selectExpr(
        "key", "offset", "phrase", "place - phrase_place AS place"
    ).distinct()
    hits = join_lookup(phrases, holders, ["phrase"])
    begins = col("place") - col("shift")
    candidates = hits.groupBy(
        "key", "offset", "item", "length", floor(begins / col("length"))
    ).agg(
        greatest(F.min(begins) - col("length"), lit(0)).alias("low"),
        (F.max(begins) + 2 * col("length")).alias("high"),
    )
    around = substring(
        "words", _WORD_BYTES * col("low") + 1, _WORD_BYTES * (col("high") - col("low"))
    )
    windows = candidates.join(passages, ["key", "offset"]).select(
        "key",
        "item",
        "length",
        (col("offset") + col("low")).alias("offset"),
        around.alias("window"),
    )

    def align(item_words: pa.Array, windows: pa.Array) -> pa.Array:
        found = []
        for pair in zip(item_words, windows):
            item, window = (
                np.frombuffer(words.as_buffer(), np.uint32) for words in pair
            )
            found.append(
                best_alignment(item, window, evidence.points_needed(len(item)))
            )
        return pa.array(found, _ALIGNMENT_TYPE)

    # Marked as nondeterministic, the function is not evaluated once more for the filter.
    aligned = arrow_udf(
        align, "points bigint, start bigint, end bigint"
    ).asNondeterministic()("words", "window")
    copies = (
        join_lookup(windows, items, ["item"])
        .withColumn("best", aligned)
        .filter("best.points > 0")
    )
    return copies.select(
        "key",
        "item",
        (col("best.points") / (MATCH * col("length"))).alias("similarity"),
        (col("offset") + col("best.start")).alias("first_word"),
        (col("offset") + col("best.end")).alias("end_word"),
    )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
    for batch in batches:
        for rows in balanced_slices(byte_lengths(batch["text"])):
            yield batch[rows], WordBatch.normalized(batch["text"][rows])


def _pack_hashes(hashes: np.ndarray) -> bytes:
    return hashes.astype(np.uint32).tobytes()


def _tokenize_items(items: DataFrame, evidence: ContaminationConfig) -> DataFrame:
    """Per distinct text: ``item``, its packed ``words``, their ``hashes``, and those of the ``grams`` they start."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_word_batches(batches):
            offsets = words.offsets.astype(np.int32)
            columns = {
                "item": batch["item"],
                "words": pa.array(
                    map(_pack_hashes, np.split(words.hashes, offsets[1:-1])),
                    pa.binary(),
                ),
                "hashes": pa.ListArray.from_arrays(
                    offsets, words.hashes.view(np.int64)
                ),
                "grams": pa.ListArray.from_arrays(
                    offsets, words.window_hashes(evidence.seed_words).view(np.int64)
                ),
            }
            yield pa.record_batch(columns)

    named = items.select(_item_key(), "text")
    schema = "item bigint, words binary, hashes array<bigint>, grams array<bigint>"
    return (
        named.distinct()
        .mapInArrow(split, schema)
        .filter(F.size("hashes") >= evidence.seed_words)
    )


def _count_words(docs: DataFrame, vocabulary: Broadcast[_BloomFilter]) -> DataFrame:
    """How often the corpus holds each ``word`` of the vocabulary. All other words are counted under 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_batches(batches):
            known = np.where(
                vocabulary.value.passes(words.hashes), words.hashes.view(np.int64), 0
            )
            yield pa.record_batch(
                list(np.unique(known, return_counts=True)), ["word", "count"]
            )

    partial = docs.select("text").mapInArrow(count, "word bigint, count bigint")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def _select_seed_ngrams(
    items: DataFrame, counts: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    """The rare n-grams: ``gram``, its ``item``, that item's ``length``, and the ``item_place`` where it starts."""
    counts, corpus = checkpoint_with_metrics(counts, words=F.sum("count"))
    places = items.select(
        "item",
        F.size("hashes").alias("length"),
        posexplode(arrays_zip("hashes", "grams")),
    )
    places = places.selectExpr(
        "item", "length", "pos AS item_place", "col.hashes AS word", "col.grams AS gram"
    )
    is_whole = col("item_place") + evidence.seed_words <= col("length")

    # A word counts once for each n-gram that it starts, so a passage is no less rare for being in many items.
    uses = count_distinct(when(is_whole, col("gram")).otherwise(0)).alias("in_items")
    in_items, benchmark = checkpoint_with_metrics(
        places.groupBy("word").agg(uses), words=F.sum("in_items")
    )
    in_items = in_items.join(counts, "word", "left")
    corpus_share = (coalesce("count", lit(0)) + 1) / ((corpus["words"] or 0) + 1)
    believable_share = (
        _MOST_EXCESS
        * col("in_items")
        / ((benchmark["words"] or 0) + _UNSEEN_ITEM_WORDS)
    )
    shares = in_items.select(
        "word", log(least(corpus_share, believable_share)).alias("log_share")
    )
    gram_words = (
        Window.partitionBy("item")
        .orderBy("item_place")
        .rowsBetween(0, evidence.seed_words - 1)
    )
    grams = join_lookup(places, shares, ["word"]).withColumn(
        "log_chance", F.sum("log_share").over(gram_words)
    )

    def is_among_first(*order: str) -> Column:
        return (
            row_number().over(Window.partitionBy("item").orderBy(*order, "item_place"))
            <= evidence.least_seeds
        )

    spread = (
        places.filter(is_whole)
        .groupBy("gram")
        .agg(count_distinct("item").alias("items"))
    )
    is_rare = col("log_chance") <= math.log(evidence.chance)
    is_seed = (
        is_rare | is_among_first("log_chance") | is_among_first("items", "log_chance")
    )
    seeds = (
        join_lookup(grams.filter(is_whole), spread, ["gram"])
        .withColumn("is_seed", is_seed)
        .filter("is_seed")
    )
    return seeds.select("gram", "item", "length", "item_place")


def _group_seeds_into_phrases(seeds: DataFrame) -> DataFrame:
    """``seeds`` with one ``phrase`` for all n-grams that stand in the same items, equally far apart in each.

    An ``item_place`` becomes the n-gram's ``phrase_place`` plus the ``shift`` of the phrase in that item.
    """
    first = F.min(struct("item", "item_place"))["item_place"].alias("phrase_place")
    shifted = join_lookup(seeds, seeds.groupBy("gram").agg(first), ["gram"])
    shifted = shifted.selectExpr(
        "gram", "item", "length", "phrase_place", "item_place - phrase_place AS shift"
    )
    phrases = shifted.groupBy("gram").agg(
        bit_xor(xxhash64("item", "shift")).alias("phrase")
    )
    return join_lookup(shifted, phrases, ["gram"])


def _extract_candidate_passages(
    docs: DataFrame, seeds: Broadcast[_BloomFilter], seed_words: int, reach: int
) -> DataFrame:
    """The stretches within ``reach`` words of a seed: ``key``, ``offset`` in the document, ``words`` and ``hits``.

    A stretch has the hits of one section of its document only, so that it is short however dense they are.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_word_batches(batches):
            grams = words.window_hashes(seed_words)
            places = np.flatnonzero(
                seeds.value.passes(grams) & words.window_fits(seed_words)
            )
            gaps_so_far = np.cumsum(np.diff(places, prepend=0) > 2 * reach)
            sections = (places - words.offsets[words.owners[places]]) // max(
                _SECTION_WORDS, reach
            )
            bounds = np.append(
                find_run_starts(words.owners[places], gaps_so_far, sections),
                len(places),
            )
            firsts = places[bounds[:-1]]
            lasts = places[bounds[1:] - 1]
            owners = words.owners[firsts]
            lows = np.maximum(firsts - reach, words.offsets[owners])
            highs = np.minimum(lasts + reach, words.offsets[owners + 1])
            hits = [
                grams[places].view(np.int64),
                places - np.repeat(lows, np.diff(bounds)),
            ]
            columns = {
                "key": batch["key"].take(owners),
                "offset": lows - words.offsets[owners],
                "words": pa.array(
                    [
                        _pack_hashes(words.hashes[low:high])
                        for low, high in zip(lows, highs)
                    ],
                    pa.binary(),
                ),
                "hits": pa.ListArray.from_arrays(
                    bounds.astype(np.int32),
                    pa.StructArray.from_arrays(hits, ["gram", "place"]),
                ),
            }
            yield pa.record_batch(columns)

    return docs.select(document_key().alias("key"), "text").mapInArrow(
        search,
        "key struct<id: bigint, content: bigint>, offset bigint, words binary, "
        "hits array<struct<gram: bigint, place: bigint>>",
    )
