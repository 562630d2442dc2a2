"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). For operators with large
outputs, the query returns counts and checksums instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from loanstrata.llm.chat_format import format_conversations, parse_conversations
from loanstrata.llm.decontamination import find_benchmark_overlaps
from loanstrata.llm.embedding_dedup import group_similar_embeddings
from loanstrata.llm.line_dedup import dedup_lines
from loanstrata.llm.main_text import extract_main_text
from loanstrata.llm.mixing import assign_round_robin_weights, plan_mix, word_count
from loanstrata.llm.near_dedup import SimilarityConfig, group_near_duplicates
from loanstrata.llm.reply_trees import as_reply_chains
from loanstrata.llm.sharding import assign_shards
from loanstrata.llm.token_files import ids_checksum, read_tokens, write_tokens
from loanstrata.llm.toxicity import (
    ClassifierChain,
    fit_chain,
    is_rejected,
    score_toxicity,
)
from loanstrata.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on ``labels`` that predicts ``low_quality``, then ``toxic``."""
    return fit_chain(
        docs,
        labels.withColumn("low_quality", 1 - col("quality")),
        ["low_quality", "toxic"],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus from each document."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix using :data:`SOURCE_WEIGHTS` and return the number of words ``taken`` per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_mix(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS), col("size")
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a 0-based ``slot`` in it. ``law`` records that shards are balanced by bytes.

    ``grown_shard`` is null because reassignment after adding a shard depends on byte sizes, not just the id.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    with_checksums = docs.selectExpr(
        "doc_id", "text", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    return assign_shards(
        with_checksums, NUM_SHARDS, scratch_path(spark, "slot-map")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matching benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id", "contaminated", "overlap_words", "item_id"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat chat logs (conv_id, turn, role, text), parse them back, and return counts and checksums."""
    parsed = parse_conversations(
        materialize(format_conversations(as_reply_chains(turns)))
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token ids, then read back each document's offset, token count and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    path = scratch_path(spark, "corpus")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        is_rejected(["toxic"]).alias("toxic"),
        col("scores.toxic").alias("toxic_probability"),
        col("scores.low_quality").alias("low_quality_probability"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
