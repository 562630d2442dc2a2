"""Vectorized conversion of text batches to numeric sequences within a task, with no per-word Python loop."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


class Sequences(NamedTuple):
    """A ragged array with one sequence per text. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to the indices of the texts that contain them."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about :data:`CHUNK_BYTES` each, to keep a task's intermediate arrays small."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    yield from starmap(
        slice,
        pairwise(
            [0, *np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1, len(texts)]
        ),
    )
    # Workers outlive their tasks, and Arrow would otherwise hold this memory while the worker is idle.
    pa.default_memory_pool().release_unused()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def flat_map_words(
    texts: pa.Array, convert: Callable[[pa.Array], Sequences]
) -> Sequences:
    """Split texts on ASCII whitespace, apply ``convert`` to the words, and concatenate the results per text.

    ``convert`` receives each distinct word once. It must return an empty sequence for the empty string.
    """
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    converted = convert(dict_encoded.dictionary).to_arrow().take(dict_encoded.indices)
    return Sequences(
        converted.values.to_numpy(),
        converted.offsets.to_numpy()[words.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> Sequences:
    """Compute a 64-bit hash for each non-empty word."""
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words.filter(is_nonempty).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return Sequences(
        np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded)),
        lengths_to_bounds(is_nonempty),
    )


def flat_map_normalized_words(
    texts: pa.Array, convert: Callable[[pa.Array], Sequences] = hash_words
) -> Sequences:
    """Like :func:`flat_map_words`, but for lowercased alphanumeric tokens, so punctuation is ignored."""

    def normalize_and_convert(words: pa.Array) -> Sequences:
        tokens = pc.split_pattern_regex(
            pc.replace_substring_regex(
                pc.utf8_lower(words), _UNSPACED_SCRIPT_PATTERN, r" \1 "
            ),
            _NON_WORD_PATTERN,
        )
        converted = convert(tokens.flatten())
        return Sequences(converted.values, converted.bounds[tokens.offsets.to_numpy()])

    return flat_map_words(texts, normalize_and_convert)


def hash_windows(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, compute a signed hash of the word hashes at the ascending relative ``offsets``.

    The offsets are included in the hash. The caller must skip windows that extend past the end of a text.
    """
    padded = np.concatenate([words, np.zeros(offsets[-1], np.uint64)])
    hashes = np.full(
        len(words), xxh3_64_intdigest(np.asarray(offsets, "<i4").tobytes()), np.uint64
    )
    for offset in offsets:
        hashes ^= padded[offset : offset + len(words)]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
