"""Detect near-duplicate documents by the Jaccard similarity of their word shingles, using bottom-k sketches.

A sketch holds the k smallest hashes of a document's shingles under a single hash function (Broder, "On the
Resemblance and Containment of Documents", 1997). The k smallest values across two sketches are a random sample
of the union of both sets, so the fraction present in both sketches estimates the similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
)
from xxhash import xxh3_128_digest

from loanstrata.llm.linking import (
    CandidateRefiner,
    linked_groups,
    filter_by_nodes,
    filter_shared_postings,
    join_pair_attributes,
    with_group_first,
)
from loanstrata.llm.rows import (
    document_key,
    join_results,
    lookup,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from loanstrata.llm.words import iter_chunks, hash_words, flat_map_words, hash_windows
from loanstrata.operators.lookup import LookupTable
from loanstrata.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.
    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. The false
    negative rate is at most ``miss_probability`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles and sketches cannot be empty, and the threshold is above 0 and at most 1"
            )
        if self.tolerated >= self.sketch_size:
            raise ValueError(
                "The sketch is too small for this threshold and miss probability"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding errors cannot exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def tolerated(self) -> int:
        """The maximum number of mismatches allowed in a union sketch, derived from a binomial tail bound."""
        size = self.sketch_size
        tail_probability = Fraction(0)
        for mismatches in range(size, 0, -1):
            tail_probability += (
                comb(size, mismatches)
                * (1 - self.ratio) ** mismatches
                * self.ratio ** (size - mismatches)
            )
            if tail_probability > self.miss_probability:
                return mismatches
        return 0

    def tolerated_for(self, n_shingles: Column) -> Column:
        """Return :attr:`tolerated`, capped at the most mismatches a set of this size can have with a near duplicate."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return least(
            floor(n_shingles * (denominator - numerator) / numerator),
            lit(self.tolerated),
        )

    def holds(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two UTF-8 texts meets the threshold."""
        left_shingles, right_shingles = (
            self._shingles(text.lower().split()) for text in (left, right)
        )
        overlap = len(left_shingles & right_shingles)
        return overlap >= self.ratio * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def _shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )


def group_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are kept. Every
    edge is verified against the full shingle sets of both texts, regardless of length.

    - A text shorter than the shingle width has one shingle. A null text or one without words has no shingles
      and never matches.
    - A row with a null id is kept only if all ids in its group are null; its ``component_id`` is then null.
    - Duplicate rows get the same result. Different texts with the same id are compared individually.
    """
    return _groups(docs, resemblance, id_column, text_column).selectExpr(
        "key.id AS doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, preserving all input columns."""
    duplicate_keys = (
        _groups(docs, resemblance, id_column, text_column)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    return unpack_columns(
        join_results(
            pack_columns(docs, key=document_key(id_column, text_column)),
            materialize(duplicate_keys),
            "anti",
        )
    )


@materialized
def _groups(
    docs: DataFrame, resemblance: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    sketches = materialize(_build_sketches(texts, resemblance))
    sets = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("first"), any_value("sketch").alias("sketch"))
        .withColumn("node", monotonically_increasing_id())
    )
    postings = materialize(_build_prefix_postings(sets, resemblance))
    candidate_sets = materialize(filter_by_nodes(sets, postings))
    joined_texts = join_results(
        texts, candidate_sets.selectExpr("first AS key", "node"), "inner"
    )
    candidate_texts = materialize(joined_texts.drop("key").distinct())
    roots = linked_groups(
        postings,
        partial(_verify_candidate_pairs, resemblance, candidate_sets, candidate_texts),
        _build_candidate_refiner(resemblance, candidate_texts),
    )

    representatives = with_group_first(sets, roots).selectExpr(
        "digest", "group_first.id AS first_id"
    )
    return (
        LookupTable(representatives, "digest", is_small=False)
        .join(sketches.drop("sketch"))
        .selectExpr("key", "n_shingles", "coalesce(first_id, key.id) AS component_id")
        .withColumn("kept", equal_null("key.id", "component_id"))
    )


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    word_hashes = flat_map_words(
        texts, lambda vocabulary: hash_words(pc.ascii_lower(vocabulary))
    )
    shingle_hashes = hash_windows(word_hashes.values, range(width))
    for start, stop in pairwise(word_hashes.bounds.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield hash_windows(word_hashes.values[start:stop], range(width))[:1]


def _build_sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute each document's ``sketch``, plus the size and ``digest`` of its full shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            sets = list(_hash_shingles(batch["text"], resemblance.shingle_words))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "sketch": pa.array(
                        [hashes[: resemblance.sketch_size] for hashes in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles bigint, digest binary, sketch array<bigint>",
    )


def _build_prefix_postings(sets: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Build a prefix-filtered inverted index of sketch hashes.

    A pair that passes the sketch estimate has at most the tolerated number of mismatches, so indexing one more hash
    than that per document guarantees that it shares a posting list. Indexing the rarest hashes prevents common
    passages from producing long posting lists.
    """
    postings = sets.select("node", "n_shingles", explode("sketch").alias("key"))
    n_skipped = (
        least("n_shingles", lit(resemblance.sketch_size))
        - resemblance.tolerated_for(col("n_shingles"))
        - 1
    )
    return (
        _rank_postings(postings)
        .where(col("rank") > n_skipped)
        .select("key", "node", "list_size")
    )


def _rank_postings(postings: DataFrame) -> DataFrame:
    """Keep hashes shared between documents and add a 1-based ``rank`` per document, most frequent first."""
    frequency_window = Window.partitionBy("node").orderBy(desc("list_size"), "key")
    return filter_shared_postings(postings).withColumn(
        "rank", row_number().over(frequency_window)
    )


def _build_candidate_refiner(
    resemblance: SimilarityConfig, texts: DataFrame
) -> CandidateRefiner:
    """Build a refiner to prune similar but below-threshold pairs that sketches are too coarse to reject.

    Applies the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
    to full shingle sets: a pair's overlap cannot exceed the rank of its rarest shared shingle in either document.
    """
    numerator, denominator = resemblance.ratio.as_integer_ratio()

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= (size + other_size) * numerator
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            sets = pa.array(
                _hash_shingles(batch["text"], resemblance.shingle_words),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch({"node": batch["node"], "keys": sets})

    def rebuild_postings(nodes: DataFrame) -> DataFrame:
        sets = filter_by_nodes(texts, nodes).mapInArrow(
            hash_batches, "node bigint, keys array<bigint>"
        )
        postings = materialize(
            sets.selectExpr(
                "node", "bigint(size(keys)) AS n_shingles", "explode(keys) AS key"
            )
        )
        rank, size = col("rank"), col("n_shingles")
        prefix_postings = materialize(
            _rank_postings(postings).where(
                rank.cast("bigint") * denominator >= size * numerator
            )
        )
        # Keep a posting only if it can meet the threshold with the smallest eligible document in its posting list.
        min_sizes = (
            prefix_postings.where(meets_threshold(rank, size, size))
            .groupBy("key")
            .agg(F.min(size).alias("smallest"))
        )
        filtered_postings = lookup(materialize(min_sizes), "key").join(
            prefix_postings, "semi", meets_threshold(rank, size, col("smallest"))
        )
        return materialize(filtered_postings)

    sizes = col("left.n_shingles"), col("right.n_shingles")
    return CandidateRefiner(
        rebuild_postings, meets_threshold(least("left.rank", "right.rank"), *sizes)
    )


def _verify_candidate_pairs(
    resemblance: SimilarityConfig, sets: DataFrame, texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Filter candidate pairs by their sketch estimate, then by the exact Jaccard similarity of their texts."""

    @arrow_udf("bigint")
    def count_mismatches(left: pa.Array, right: pa.Array) -> pa.Array:
        sketches = (
            (a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(left, right, strict=True)
        )
        return pa.array(
            [
                _count_sketch_mismatches(*pair, resemblance.sketch_size)
                for pair in sketches
            ],
            pa.int64(),
        )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = (
            resemblance.holds(a.as_py(), b.as_py())
            for a, b in zip(left, right, strict=True)
        )
        return pa.array(matches, pa.bool_())

    numerator, denominator = resemblance.ratio.as_integer_ratio()
    min_size, max_size = (
        func("one_n_shingles", "other_n_shingles") for func in (least, greatest)
    )
    candidates = (
        join_pair_attributes(pairs, sets.select("node", "n_shingles", "sketch"))
        .where(min_size * denominator >= max_size * numerator)
        .where(
            count_mismatches("one_sketch", "other_sketch")
            <= resemblance.tolerated_for(min_size)
        )
    )
    with_texts = join_pair_attributes(
        materialize(candidates.select("one", "other")), texts
    )
    return with_texts.where(
        is_near_duplicate(
            col("one_text").cast("binary"), col("other_text").cast("binary")
        )
    )


def _count_sketch_mismatches(
    left: np.ndarray, right: np.ndarray, sketch_size: int
) -> int:
    _, counts = np.unique(np.concatenate([left, right]), return_counts=True)
    return np.count_nonzero(counts[:sketch_size] == 1)
