"""Read and write a tokenized corpus as ORC files.

``<path>/tokens`` holds one row per document, sorted by ascending id across files. ORC stores a stripe's token ids
as one run-length encoded integer stream, and stripes can be read in parallel. The row index and the Bloom
filters on ``doc_id`` let readers skip stripes and row groups that do not contain the requested documents.
``<path>/parts`` holds each file's offset in the global token stream. It is written last, as a completion marker.
"""

from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from loanstrata.llm.rows import column, sanitize_text
from loanstrata.llm.words import (
    Sequences,
    lengths_to_bounds,
    iter_chunks,
    flat_map_words,
)

STRIPE_BYTES = 32 << 20
ROW_GROUP_DOCUMENTS = 1_000
# Memory budget for each Python worker's word cache, at about 40 bytes per word.
REMEMBERED_BYTES = 48 << 20
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_WORDS_PER_CALL = 100
_WORD_SEPARATOR = " ~ "
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's  1 2,\tof THE end.\n\n(New York)\r\n\v\f. \N{COMBINING ACUTE ACCENT}e - - Who?! etc., unspeakablest "


class Encoder:
    """Encodes texts exactly like the tokenizer with the given JSON definition, without adding special tokens.

    Some tokenizers drop whitespace, ignore case and split words at punctuation. For these, a text's ids are the
    concatenated ids of its words, so each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered = _WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> Sequences:
        if self.goes_by_word:
            return flat_map_words(texts, self._encode_spellings)
        return _unpack_sequences(list(map(self._packed_ids, texts.to_pylist())))

    @cached_property
    def goes_by_word(self) -> bool:
        """Whether per-word encoding keeps added tokens intact and matches the tokenizer on an edge-case probe text."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            token.split() != [token] or not token.strip(ascii_letters + _PUNCTUATION)
            for token in added_tokens
        ):
            return False
        return flat_map_words(
            pa.array([_PROBE_TEXT]), self._encode_spellings
        ).values.tobytes() == self._packed_ids(_PROBE_TEXT)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _packed_ids(self, text: str) -> bytes:
        # Skips offset tracking. A larger batch would start one thread per core, but a task has only one core.
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("i", encoding.ids).tobytes()

    def _packed_ids_of_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in separator-joined batches, or one at a time if their ids contain the separator's ids."""
        separator_ids = self._packed_ids(_WORD_SEPARATOR)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            segments = (
                self._packed_ids(_WORD_SEPARATOR.join(batch)).split(separator_ids)
                if separator_ids
                else []
            )
            is_valid_split = len(segments) == len(batch) and not any(
                len(segment) % 4 for segment in segments
            )
            yield from segments if is_valid_split else map(self._packed_ids, batch)

    def _encode_spellings(self, unique_words: pa.Array) -> Sequences:
        """Encode words, first lowercasing ASCII words such as ``Word,`` and splitting off trailing punctuation."""
        letters = pc.ascii_rtrim(unique_words, _PUNCTUATION)
        punctuation = pc.ascii_ltrim(unique_words, ascii_letters)
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(letters), punctuation, " "
        )
        return flat_map_words(
            pc.if_else(pc.ascii_is_alpha(letters), normalized, unique_words),
            self._encode_words,
        )

    def _encode_words(self, unique_words: pa.Array) -> Sequences:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["word"], unique_words)
        )
        new_entries = self._encode_new(
            unique_words.filter(pc.invert(pc.is_in(unique_words, cache_hits["word"])))
        )
        if self._remembered.nbytes < REMEMBERED_BYTES and len(new_entries):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        ids = (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, entries["word"]))
        )
        return Sequences(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_new(self, words: pa.Array) -> pa.Table:
        """Encode uncached words. Plain a-z words need no normalization or splitting and go straight to the model."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        tokenize = self._tokenizer.model.tokenize
        plain_words, other_words = (
            words.filter(mask).to_numpy(False).tolist()
            for mask in (is_plain, pc.invert(is_plain))
        )
        packed = [
            array("i", [token.id for token in tokenize(word)]).tobytes()
            for word in plain_words
        ]
        packed += self._packed_ids_of_words(other_words)
        return pa.table(
            [plain_words + other_words, _unpack_sequences(packed).to_arrow()],
            schema=_WORD_IDS_SCHEMA,
        )


def _unpack_sequences(packed: list[bytes]) -> Sequences:
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return Sequences(
        np.frombuffer(b"".join(packed), np.int32), lengths_to_bounds(lengths)
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the corpus to ``path``, which must not exist yet.

    ``tokenizer_file`` is a JSON file from the tokenizers library, and only needs to exist on the driver.
    A null or empty text yields only the end id. Every row is written, including duplicates; null ids sort
    last, and rows with the same id are ordered by a hash of their text. Other columns are not written.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = tokenizer_broadcast.value.setdefault(
            "encoder", Encoder(tokenizer_broadcast.value["definition"])
        )
        offset = 0
        for batch in iter_chunks(batches):
            ids = encoder.encode(batch["text"])
            with_eos = Sequences(
                np.insert(ids.values, ids.bounds[1:], end_id),
                lengths_to_bounds(ids.lengths + 1),
            )
            columns = [
                batch["doc_id"],
                batch["part"],
                offset + with_eos.bounds[:-1],
                with_eos.lengths,
                with_eos.to_arrow(),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "part", "offset", "n_tokens", "ids"]
            )
            offset += len(with_eos.values)

    texts = docs.select(
        column(id_column).alias("doc_id"),
        sanitize_text(text_column).alias("text"),
        spark_partition_id().alias("origin"),
    )
    # The last sort key allows even a long run of duplicate rows to be split across files.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    ordered = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(
        encode_partition,
        f"doc_id {id_type}, part int, offset bigint, n_tokens bigint, ids array<int>",
    )
    options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_GROUP_DOCUMENTS,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_GROUP_DOCUMENTS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**options).orc(f"{path}/tokens", compression="zstd")
    tokenizer_broadcast.unpersist()
    _summarize_partitions(
        spark.read.schema(encoded.schema).orc(f"{path}/tokens")
    ).write.orc(f"{path}/parts")


def _summarize_partitions(tokens: DataFrame) -> DataFrame:
    """Return one summary row per write task, so the row count is bounded by the number of shuffle partitions."""
    parts = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    return parts.withColumn(
        "part_start", F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a tokenized corpus as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if it is selected.
    """
    part_offsets = broadcast(
        spark.read.orc(f"{path}/parts").select("part", "part_start")
    )
    tokens = spark.read.orc(f"{path}/tokens").join(part_offsets, "part")
    return tokens.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of token ids serialized as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                crc32(values[start:stop])
                for start, stop in pairwise(id_lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return checksum(ids)
