"""Detect benchmark passages in training documents, allowing for word substitutions.

The search uses spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002): hashes of word windows under masks that
ignore some positions. The masks are chosen so that at least one skips all substituted words, wherever they occur.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from loanstrata.llm.rows import (
    document_key,
    join_results,
    lookup,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from loanstrata.llm.words import (
    Sequences,
    iter_chunks,
    flat_map_normalized_words,
    hash_windows,
)
from loanstrata.sources.scratch import materialize, materialized

# Cap the Bloom filter of benchmark seeds at 32 MB. As it saturates, more false positives reach the join.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 64
_FILTER_SHIFTS = (0, 12, 24, 36)
_PADDING_WORD = 0


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: ``window`` consecutive words, of which up to ``substitutions`` may differ.

    Words are case-insensitive runs of letters and digits. An item shorter than the window must match over its full
    length, with the same fraction of substitutions allowed, rounded down: by default one for 8 to 12 words. Items
    with fewer than ``shortest_item`` words are skipped, as they would match by chance.
    In a mask, 1 marks a word that is hashed. Mask sets that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if self.shortest_item < 1 or any(
            mask[0] != "1" or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "Items have at least one word, and masks begin with 1 and fit into the window"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets()
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"No mask finds a window in which the words at {substituted} differ"
                )

    def offsets(self, length: int | None = None) -> list[Sequence[int]]:
        """Return the hashed positions of each mask for overlaps of ``length`` words, by default a full window."""
        if length not in (None, self.window):
            # Assign positions round-robin to (allowed substitutions + 2) buckets, so at least two match exactly.
            num_buckets = self.tolerated(length) + 2
            return [
                [i for i in range(length) if i % num_buckets in pair]
                for pair in combinations(range(num_buckets), 2)
            ]
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def tolerated(self, length: int) -> int:
        """Return the number of substitutions allowed in an overlap of ``length`` words."""
        return self.substitutions * length // self.window

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets())

    def contexts(self, words: Sequences, starts: np.ndarray) -> pa.Array:
        """Pack the words of all windows around each seed into bytes as 32-bit hashes, padding outside the text."""
        row_indices = words.owners(starts)[:, None]
        positions = starts[:, None] + np.arange(-self.lead, self.window)
        in_bounds = (positions >= words.bounds[row_indices]) & (
            positions < words.bounds[row_indices + 1]
        )
        hashes = np.maximum(
            words.values.take(positions, mode="clip").astype("<u4"), _PADDING_WORD + 1
        )
        packed = pa.py_buffer(np.where(in_bounds, hashes, _PADDING_WORD).tobytes())
        return pa.Array.from_buffers(
            pa.binary(4 * positions.shape[1]), len(starts), [None, packed]
        ).cast(pa.binary())


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag for overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    ``overlaps`` lists the matched word spans, as zero-based ``start`` and exclusive ``stop``. ``overlap_words`` is
    their total length, and ``item_id`` is the minimum matching item id. Every overlap that :class:`SpacedSeeds`
    defines is found, at any position in texts and items of any length.

    Null and empty texts never match, as documents or as benchmark items. Each row is evaluated on its own text,
    even if its id is null or duplicated. Items with a null id are still matched.
    """
    contaminated_docs = _contaminated(docs, benchmark, seeds, id_column, text_column)
    return unpack_columns(
        join_results(
            pack_columns(docs, key=document_key(id_column, text_column)),
            contaminated_docs,
        ),
        contaminated=col("overlaps").isNotNull(),
        overlap_words=coalesce("overlap_words", lit(0)),
        item_id=col("item_id"),
        overlaps=coalesce("overlaps", array()),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlaps` flags as contaminated, without adding columns."""
    contaminated_keys = _contaminated(
        docs, benchmark, seeds, id_column, text_column
    ).select("key")
    return unpack_columns(
        join_results(
            pack_columns(docs, key=document_key(id_column, text_column)),
            contaminated_keys,
            "anti",
        )
    )


@materialized
def _contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark, seeds))
    hits = lookup(benchmark_seeds, "seed").join(
        materialize(_extract_candidate_seeds(texts, benchmark_seeds, seeds)), "inner"
    )
    # collect_set stays bounded: a document has only a few distinct spans per word, however many items match it.
    doc_spans = (
        _verify_seed_hits(hits, seeds)
        .groupBy("key")
        .agg(
            F.min("item_id").alias("item_id"),
            collect_set(struct("start", "stop")).alias("spans"),
        )
    )
    word_positions = array_distinct(
        flatten(transform("spans", lambda span: sequence(span.start, span.stop - 1)))
    )
    doc_coverage = doc_spans.select(
        "key", "item_id", sort_array(word_positions).alias("words")
    )
    return doc_coverage.select(
        "key",
        "item_id",
        size("words").cast("bigint").alias("overlap_words"),
        _group_consecutive_runs(col("words")).alias("overlaps"),
    )


def _group_consecutive_runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous ``[start, stop)`` spans."""
    run_starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _extract_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return every benchmark ``seed`` with its context words, deduplicated across items."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = flat_map_normalized_words(batch["text"])
            lengths = np.repeat(np.minimum(words.lengths, seeds.window), words.lengths)
            for length in np.unique(
                lengths[lengths >= min(seeds.shortest_item, seeds.window)]
            ).tolist():
                for offsets in seeds.offsets(length):
                    hashes = hash_windows(words.values, offsets)
                    for starts in _batch_valid_starts(
                        words, np.flatnonzero(lengths == length), offsets
                    ):
                        yield pa.record_batch(
                            {
                                "seed": hashes[starts],
                                "test_context": seeds.contexts(words, starts),
                                "length": np.full(len(starts), length),
                                "item_id": batch["item_id"].take(words.owners(starts)),
                            }
                        )

    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    item_seeds = items.mapInArrow(
        hash_items,
        f"seed bigint, test_context binary, length bigint, item_id {id_type}",
    )
    return item_seeds.groupBy("seed", "test_context", "length").agg(
        F.min("item_id").alias("item_id")
    )


def _extract_candidate_seeds(
    texts: DataFrame, benchmark_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the document seeds that pass the benchmark's Bloom filter. The rest are dropped map-side."""
    seed_count, lengths = benchmark_seeds.agg(count("*"), collect_set("length")).first()
    masks = [offsets for length in sorted(lengths) for offsets in seeds.offsets(length)]
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, seed_count)
    )

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = flat_map_normalized_words(batch["text"])
            for offsets in masks:
                hashes = hash_windows(words.values, offsets)
                for starts in _batch_valid_starts(
                    words, _probe_bloom_filter(hashes, broadcast_filter.value), offsets
                ):
                    row_indices = words.owners(starts)
                    yield pa.record_batch(
                        {
                            "seed": hashes[starts],
                            "context": seeds.contexts(words, starts),
                            "context_start": starts
                            - words.bounds[row_indices]
                            - seeds.lead,
                            "key": batch["key"].take(row_indices),
                        }
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        hash_documents,
        f"seed bigint, context binary, context_start bigint, key {key_type}",
    )


def _batch_valid_starts(
    words: Sequences, starts: np.ndarray, offsets: Sequence[int], most: int = 50_000
) -> list[np.ndarray]:
    """Return the start positions where the mask fits within one text, in batches of up to ``most``."""
    valid_starts = starts[starts + offsets[-1] < words.bounds[words.owners(starts) + 1]]
    return [valid_starts[i : i + most] for i in range(0, len(valid_starts), most)]


def _build_bloom_filter(benchmark_seeds: DataFrame, seed_count: int) -> np.ndarray:
    num_bits = min(_FILTER_BITS_PER_SEED << seed_count.bit_length(), MAX_FILTER_BITS)
    bit_indices = array(
        *(
            shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    nonzero_blocks = (
        benchmark_seeds.select(explode(bit_indices).alias("bit"))
        .groupBy(expr("bit DIV 64 AS index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_blocks["index"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that may be in the filter."""
    positions = np.arange(len(hashes))
    for shift in _FILTER_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bloom) - 1)
        hits = np.flatnonzero(
            (bloom.take(bit_indices >> 6) >> (bit_indices & 63)) & 1 == 1
        )
        positions, hashes = positions[hits], hashes[hits]
    return positions


def _verify_seed_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each hit's contexts and return the ``start`` and ``stop`` of windows within the substitution limit."""

    def decode_contexts(contexts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(contexts.to_numpy(zero_copy_only=False)), "<u4"
        ).reshape(len(contexts), -1)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for length in input_batch["length"].unique().to_pylist():
                batch = input_batch.filter(input_batch["length"].to_numpy() == length)
                doc_words = decode_contexts(batch["context"])
                item_words = decode_contexts(batch["test_context"])
                costs = np.where(
                    (doc_words == _PADDING_WORD) | (item_words == _PADDING_WORD),
                    seeds.window,
                    doc_words != item_words,
                )
                is_match = sliding_window_view(costs, length, axis=1).sum(
                    axis=2
                ) <= seeds.tolerated(length)
                # Merge consecutive matching windows into one span.
                rows, boundaries = np.nonzero(
                    np.diff(is_match, axis=1, prepend=False, append=False)
                )
                boundaries = boundaries + batch["context_start"].to_numpy()[rows]
                verified = batch.select(["key", "item_id"]).take(rows[::2])
                spans = {
                    "start": boundaries[::2],
                    "stop": boundaries[1::2] - 1 + length,
                }
                yield pa.record_batch(
                    {"key": verified["key"], "item_id": verified["item_id"]} | spans
                )

    schema = hits.selectExpr(
        "key", "item_id", "0L AS start", "0L AS stop"
    ).schema.toNullable()
    return hits.drop("seed").mapInArrow(verify, schema)
