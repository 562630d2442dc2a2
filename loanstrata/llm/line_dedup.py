"""Corpus-wide deduplication of exact and near-duplicate lines, using only DataFrame operations.

Candidates are found by prefix filtering on word n-grams (Xiao et al., "Ed-Join", 2008), then pruned with bitmap
sketches (Sandes et al., "Bitmap Filter", 2020). Neither filter produces false negatives.
Edit similarity is word-level, as in Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022).
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from loanstrata.llm.linking import (
    CandidateRefiner,
    linked_groups,
    filter_by_nodes,
    join_pair_attributes,
    with_group_first,
)
from loanstrata.llm.rows import (
    column,
    digest,
    document_key,
    evaluate_once,
    lookup,
    pack_columns,
    unpack_columns,
)
from loanstrata.operators.skew import shuffle_tasks
from loanstrata.session import preferred_settings
from loanstrata.sources.scratch import materialize, materialized

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Matches lines containing only Latin-1 letters, digits, spaces, commas and full stops. Listing the characters
# individually lets the regex engine match them against a bit set in a single loop.
_PLAIN_LINE = rf"^(?>[{''.join(filter(str.isalnum, map(chr, range(256))))} ,.]*)\z"
# Bit width of a word's hash code, chosen to fit in one supplementary code point.
_CODE_BITS = 20
# One odd multiplier per n-gram position. The weighted sum of the word codes fits in 48 bits.
_NGRAM_HASH_MULTIPLIERS = (41_475_559, 35_114_287, 51_038_905, 58_457_233)
_CODE_SETTINGS = {
    # The hashes are sized not to overflow, so ANSI overflow checks would only add overhead.
    "spark.sql.ansi.enabled": "false",
    # Parquet v2 bit-packs integers, which suits hashes better than dictionary encoding.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    # Number of groups a task keeps in its hash map before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}
# Keep row groups small: a task reads whole row groups of lines and holds their n-grams in memory.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2 << 20),
    "parquet.block.row.count.limit": "8192",
}
# A 512-bit sketch distinguishes unrelated lines of up to about 512 words. Longer lines need a full comparison.
_SKETCH_BIT_COLUMNS = [f"bits_{part}" for part in range(8)]
_SKETCH_COLUMNS = ["size", "matches", "repeats", *_SKETCH_BIT_COLUMNS]
# Longer posting lists bypass the sketch filter, as comparing all their sketches would cost more than it saves.
_SKETCHED_LIST = 4096
# Lines on longer posting lists are reindexed by their rarest words instead of being compared pairwise.
_SHORT_LIST_THRESHOLD = 32
# N-grams are shuffled in multiple passes to limit peak disk usage.
_NUM_PASSES = 2
# This many n-grams use about 30 MB of task memory. The task count scales with the corpus.
_GRAMS_PER_TASK = 1 << 20
_BUCKETS_PER_TASK = 8
# An n-gram is skewed if it fills half a task in its pass. The sample is sized to contain it this many times.
_SKEW_SAMPLE_THRESHOLD = 64
# Resolution of the log-scale buckets, and the number of bits needed to store the bucket of any line size.
_STEPS_PER_DOUBLING = 16
_MAGNITUDE_BITS = 9
# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33
# Sketches make posting rows wide, so a pass handles one posting per this many corpus words, subject to a minimum.
_WORDS_PER_SKETCHED_POSTING = 28
_LEAST_POSTINGS_PER_TURN = 1 << 20


def _has_words(line: Column) -> Column:
    # Check the first character first: it is nearly always enough, and a regex match decodes its entire input.
    return F.left(line, lit(1)).rlike(f"[{_WORD_CHARACTERS}]") | line.rlike(
        f"[{_WORD_CHARACTERS}]"
    )


def _split_words(line: Column) -> Column:
    """Split a line into lowercase words (runs of letters, marks and digits). The result may contain empty strings."""
    lower, space = F.lower(line), lit(" ")
    split_on_spaces = split(
        replace(replace(lower, lit(","), space), lit("."), space), " "
    )
    # Most characters are a-z, so testing that range first is faster than a single class of all word characters.
    split_on_delimiters = split(lower, f"[^a-z](?<![{_WORD_CHARACTERS}])")
    return when(line.rlike(_PLAIN_LINE), split_on_spaces).otherwise(split_on_delimiters)


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate similar lines across documents, adding ``n_lines`` (the original count) and ``n_removed``.

    Lines are compared word by word, ignoring case and punctuation. Two lines are linked if
    1 - (word edit distance) / (word count of the longer line) is at least ``similarity``. In each connected
    component, the first line of the document with the lowest id is kept unchanged. Lines are split on LF; a CR
    remains part of its line.

    - Lines without words, such as blank lines and horizontal rules, are always kept.
    - Every row is returned, even if all its lines are removed. Null text remains null and counts as zero lines.
    - Null ids sort last. Different texts with the same id are ordered by hash, and rows with the same id and
      text are treated as one document and get the same result.
    - Texts and lines may be of any length, but comparing two lines is quadratic in their word count.
    """
    threshold = Decimal(f"{similarity:.9f}")
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    key = document_key(id_column, text_column)
    with preferred_settings(docs.sparkSession, _CODE_SETTINGS):
        lines_to_keep = _kept_lines(
            docs.select(key.alias("key"), column(text_column).alias("text")), threshold
        )
    # The right side has a row for nearly every document, so it is never broadcast.
    joined = pack_columns(docs, key=key).join(lines_to_keep, "key", "left")
    rewritten = joined.select(
        "row",
        evaluate_once(split(col("row")[text_column], "\n"), _rebuild_text).alias("new"),
    )
    return unpack_columns(
        rewritten,
        **{text_column: col("new.text")},
        n_lines=coalesce("new.before", lit(0)).cast("bigint"),
        n_removed=coalesce(col("new.before") - col("new.after"), lit(0)).cast("bigint"),
    )


def _rebuild_text(lines: Column) -> Column:
    """Rebuild the text from the lines indexed by ``kept`` and those without words, with before/after line counts."""
    wordless_indices = F.transform(
        lines, lambda line, index: when(~_has_words(line), index)
    )
    retained_indices = sort_array(
        concat(coalesce("kept", array()), array_compact(wordless_indices))
    )

    def build_result(indices: Column) -> Column:
        text = array_join(F.transform(indices, lambda index: lines[index]), "\n")
        return struct(
            text.alias("text"),
            array_size(lines).alias("before"),
            array_size(indices).alias("after"),
        )

    return evaluate_once(retained_indices, build_result)


@materialized
def _kept_lines(texts: DataFrame, similarity: Decimal) -> DataFrame:
    """Return ``kept`` per document ``key``: the indices of the lines that come first in their duplicate group."""
    with preferred_settings(texts.sparkSession, _SMALL_ROW_GROUPS):
        lines = _get_distinct_lines(texts)
    word_count = lines.agg(F.sum("size")).first()[0] or 0
    with _override_parallelism(
        texts.sparkSession,
        max(
            shuffle_tasks(lines), math.ceil(word_count / _NUM_PASSES / _GRAMS_PER_TASK)
        ),
    ):
        ngram_postings = _rarest_grams(lines, similarity)
    candidates = materialize(filter_by_nodes(lines.drop("first"), ngram_postings))
    sketches = _build_sketches(candidates, similarity)
    postings = _candidate_lists(ngram_postings, sketches, word_count)
    encoded_lines = materialize(
        filter_by_nodes(candidates, postings).select(
            "node", _encode_words_as_chars("codes").alias("symbols")
        )
    )
    confirm = partial(_similar_pairs, encoded_lines, similarity)
    roots = linked_groups(
        postings, confirm, _build_candidate_refiner(candidates, sketches, similarity)
    )
    first_occurrences = with_group_first(lines.select("node", "first"), roots).where(
        "first = group_first"
    )
    # Repartition first: a document's lines are spread across all tasks, so map-side aggregation only adds overhead.
    by_document = first_occurrences.select("first.*").repartition("key")
    # With many groups Spark uses sort-based aggregation, which is much faster when the leading key is numeric.
    return (
        by_document.groupBy("key.hash", "key")
        .agg(collect_list("number").alias("kept"))
        .select("key", "kept")
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct line, with its ``first`` occurrence, word ``codes`` and ``size`` in words."""

    def hash_word(word: Column) -> Column:
        return xxhash64(word).bitwiseAND((1 << _CODE_BITS) - 1)

    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    distinct_lines = (
        lines.groupBy(*(digest("line")[half].alias(half) for half in ("high", "low")))
        .agg(
            F.min(struct("key", "number")).alias("first"),
            any_value("line").alias("line"),
        )
        .where(_has_words(col("line")))
    )
    codes = F.transform(array_remove(_split_words(col("line")), ""), hash_word).cast(
        "array<int>"
    )
    encoded = distinct_lines.select(
        monotonically_increasing_id().alias("node"), "first", codes.alias("codes")
    )
    return materialize(encoded.withColumn("size", array_size("codes")))


def _max_ngram_width(similarity: Decimal) -> int:
    """Return the largest n-gram width for which the allowed edits leave at least one n-gram intact."""
    return max(
        width
        for width in range(1, len(_NGRAM_HASH_MULTIPLIERS) + 1)
        if width * (1 - similarity) < 1
    )


def _ngram_count(width: int) -> Column:
    """Return a line's n-gram count. Padding each end by half an n-gram makes this at least the word count."""
    return col("size") + (1 - width % 2)


def _explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Explode lines into one row per n-gram, with the line's ``tag`` and the n-gram hash as ``key``."""
    padding = array_repeat(lit(0), width // 2)
    padded = lines.select(
        "tag", "size", concat(padding, "codes", padding).alias("padded")
    )
    starts = padded.select(
        "tag",
        "padded",
        posexplode(F.slice("padded", 1, _ngram_count(width))).alias("at", "code"),
    )
    codes = [
        col("code"),
        *(col("padded")[col("at") + offset] for offset in range(1, width)),
    ]
    key = sum(
        code.cast("bigint") * factor
        for code, factor in zip(codes, _NGRAM_HASH_MULTIPLIERS[:width], strict=True)
    )
    return starts.select("tag", key.alias("key"))


@materialized
def _rarest_grams(lines: DataFrame, similarity: Decimal) -> DataFrame:
    """Build postings (``node``, ``key``) by prefix filtering, so that any two similar lines share a posting list.

    An edit changes at most n n-grams, which bounds how many can be missing from a similar line. Each line sorts its
    n-grams in a global order and indexes a prefix one longer than that bound, so two similar lines both index their
    first common n-gram. The order puts the rarest n-grams in the corpus first. A line that shares only a few phrases
    with lines of similar size therefore has only unshared n-grams in its prefix and produces no postings.
    """
    width = _max_ngram_width(similarity)
    partition_id = shiftright("node", _ROW_BITS)
    row_index = col("node") % (1 << _ROW_BITS)
    stats = lines.agg(
        F.max(partition_id) + 1, F.max(row_index) + 1, F.sum(_ngram_count(width))
    ).first()
    num_partitions, max_rows, total_ngrams = (value or 0 for value in stats)
    node_bits = (num_partitions * max_rows).bit_length()
    # A tag is a compact line id that sorts by line size.
    tagged = lines.withColumn(
        "tag",
        shiftleft(_log_bucket("size"), node_bits) + partition_id * max_rows + row_index,
    )
    shared = _filter_shared_ngrams(
        _explode_ngrams(tagged, width), total_ngrams, node_bits, similarity
    )

    max_changed = floor(col("size") * lit(width * (1 - similarity))).cast("int")
    min_overlaps = tagged.select(
        "tag", "node", (_ngram_count(width) - max_changed).alias("unspoilt")
    )
    # Repartition first: a line's n-grams are spread across all tasks, so map-side aggregation only adds overhead.
    by_line = (
        shared.repartition("tag").groupBy("tag").agg(collect_list("key").alias("keys"))
    )
    # N-grams that no similar line can share were dropped, so locate the prefix boundary from the frequent end.
    prefix_length = array_size("keys") - col("unspoilt") + 1
    prefix_keys = array_distinct(F.slice(sort_array("keys"), 1, prefix_length))
    return (
        by_line.join(min_overlaps, "tag")
        .where(prefix_length > 0)
        .select("node", explode(prefix_keys).alias("key"))
    )


def _log_bucket(value: Column | str) -> Column:
    return floor(log2(value) * _STEPS_PER_DOUBLING)


def _posting_list_key(frequency: Column, name: Column) -> Column:
    """Prefix a posting list's hash, ``name``, with the log bucket of its ``frequency`` so rare n-grams sort first."""
    prefix_bits = _MAGNITUDE_BITS + 2
    return (
        shiftleft(_log_bucket(frequency), 64 - prefix_bits)
        + shiftrightunsigned(name, prefix_bits)
    ).alias("key")


def _filter_shared_ngrams(
    grams: DataFrame, total_ngrams: int, node_bits: int, similarity: Decimal
) -> DataFrame:
    """Return the n-gram occurrences that a similar line may share, as line ``tag`` and posting list ``key``."""
    # Sampling only affects an n-gram's code path and sort position. All occurrences of skewed n-grams are kept.
    sample_rate = _SKEW_SAMPLE_THRESHOLD / max(
        total_ngrams / _NUM_PASSES / shuffle_tasks(grams) / 2, _SKEW_SAMPLE_THRESHOLD
    )
    sample_counts = grams.sample(sample_rate, seed=0).groupBy("key").count()
    skewed_keys = materialize(
        sample_counts.where(col("count") >= _SKEW_SAMPLE_THRESHOLD)
    )
    is_balanced = skewed_keys.isEmpty()
    non_skewed = (
        grams if is_balanced else grams.join(broadcast(skewed_keys), "key", "anti")
    )
    shared = _process_in_passes(
        partial(_find_repeated_ngrams, node_bits, similarity),
        non_skewed,
        "key",
        _NUM_PASSES,
    )
    if is_balanced:
        return shared
    key = _posting_list_key(col("count") / sample_rate, xxhash64("key"))
    return shared.union(grams.join(broadcast(skewed_keys), "key").select("tag", key))


def _find_repeated_ngrams(
    node_bits: int, similarity: Decimal, grams: DataFrame
) -> DataFrame:
    """Return the occurrences of n-grams shared by lines of similar size.

    Most n-grams occur only once, so per-row overhead would dominate. Instead, each occurrence is packed into one
    integer (the n-gram hash followed by the line tag) and shuffled in per-bucket arrays. Sorting an array places
    each occurrence next to those of the same n-gram in the lines closest in size.
    """
    tag_mask = (1 << (node_bits + _MAGNITUDE_BITS)) - 1
    key_hash = xxhash64("key")
    occurrence = col("use")
    bucket = pmod(key_hash, shuffle_tasks(grams) * _BUCKETS_PER_TASK)
    packed = grams.select(
        bucket.alias("bucket"),
        (key_hash.bitwiseAND(~tag_mask) + grams.tag).alias("use"),
    )
    sorted_buckets = packed.groupBy("bucket").agg(
        sort_array(collect_list("use")).alias("uses")
    )

    # Length filter: the shorter of two similar lines has at least ``similarity`` times the longer one's word count.
    max_log_gap = math.ceil(-math.log2(similarity) * _STEPS_PER_DOUBLING + 1e-6)
    preceding, current, following = (
        shiftright(get("uses", col("at") + offset), node_bits) for offset in (-1, 0, 1)
    )
    repeated = (
        sorted_buckets.select("bucket", "uses", posexplode("uses").alias("at", "use"))
        .where(
            (current - preceding <= max_log_gap) | (following - current <= max_log_gap)
        )
        .select(
            "bucket",
            occurrence.bitwiseAND(~tag_mask).alias("gram"),
            occurrence.bitwiseAND(tag_mask).alias("tag"),
        )
    )
    # Key each posting list by a hash of its members, so the many identical lists of near-duplicates collapse into one.
    ngram_window = Window.partitionBy("gram", "bucket")
    aggregates = dict(
        least=F.min("tag"),
        most=F.max("tag"),
        frequency=count("*"),
        mix=bit_xor(xxhash64("tag")),
    )
    with_stats = repeated.withColumns(
        {name: agg.over(ngram_window) for name, agg in aggregates.items()}
    )
    return with_stats.where("least < most").select(
        "tag", _posting_list_key(col("frequency"), xxhash64(*aggregates))
    )


@contextmanager
def _override_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set the parallelism to ``tasks``, overriding the session config to bound per-task memory."""
    settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        # Without whole-stage codegen, a bucket's array would be copied once per element.
        "spark.sql.codegen.wholeStage": True,
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@materialized
def _candidate_lists(listed: DataFrame, sketches: DataFrame, words: int) -> DataFrame:
    """Drop the postings ruled out by the sketches. ``words`` is the corpus word count, used to size the passes."""
    list_sizes = listed.groupBy("key").agg(count("*").alias("list_size"))
    long_lists = lookup(
        materialize(list_sizes.where(col("list_size") > _SKETCHED_LIST)), "key"
    )
    short_list_postings = long_lists.join(listed, "anti")
    num_passes = (
        short_list_postings.count()
        // max(words // _WORDS_PER_SKETCHED_POSTING, _LEAST_POSTINGS_PER_TURN)
        + 1
    )
    candidates = _process_in_passes(
        partial(_plausible_postings, sketches), short_list_postings, "key", num_passes
    )
    return candidates.distinct().unionByName(long_lists.join(listed, "inner"))


def _process_in_passes(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, by: str, turns: int
) -> DataFrame:
    """Apply ``transform`` in ``turns`` passes split on ``by``, so only one pass has shuffle files on disk at a time."""
    batches = (df.where(pmod(by, turns) == pass_index) for pass_index in range(turns))
    return reduce(DataFrame.union, (materialize(transform(batch)) for batch in batches))


def _build_sketches(lines: DataFrame, similarity: Decimal) -> DataFrame:
    """Build a sketch per ``node``: its ``size`` in words, required ``matches`` and a bitmap where each word sets a bit.

    ``repeats`` is the minimum frequency of any word in the line.
    """
    part = shiftright("key", 6) % len(_SKETCH_BIT_COLUMNS)
    bit_mask = expr("shiftleft(1L, key & 63)")
    bitmap_aggs = (
        bit_or(when(part == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SKETCH_BIT_COLUMNS)
    )
    with_keys = lines.withColumn("keys", array_distinct("codes"))
    # Avoid the slow frequency count where possible: if over half of the words are distinct, one occurs only once.
    min_frequency = when(array_size("keys") > col("size") / 2, 1).otherwise(
        array_min(_word_frequencies("codes")["uses"])
    )
    words = with_keys.withColumn("repeats", min_frequency).select(
        "node", "size", "repeats", explode("keys").alias("key")
    )
    sketches = words.groupBy("node", "size", "repeats").agg(*bitmap_aggs)
    return materialize(
        sketches.withColumn("matches", _matches(col("size"), similarity))
    )


def _passes_sketch_filter() -> Column:
    """Return a predicate that all similar ``left`` and ``right`` lines pass, as only unmatched words change bits."""
    min_matches = greatest("left.matches", "right.matches")
    max_unmatched = col("left.size") + col("right.size") - 2 * min_matches
    hamming_distance = sum(
        bit_count(col(f"left.{part}").bitwiseXOR(col(f"right.{part}")))
        for part in _SKETCH_BIT_COLUMNS
    )
    # A bit set in only one sketch represents a word whose occurrences are all unmatched.
    min_frequency = least("left.repeats", "right.repeats").cast("bigint")
    return (least("left.size", "right.size") >= min_matches) & (
        hamming_distance * min_frequency <= max_unmatched
    )


def _plausible_postings(sketches: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep postings that pass the sketch filter against another on their list, and add the resulting ``list_size``."""
    with_sketches = postings.join(sketches, "node")
    join_condition = (
        expr("left.key = right.key AND left.node != right.node")
        & _passes_sketch_filter()
    )
    left = with_sketches.alias("left")
    right = with_sketches.alias("right")
    matched = left.join(right.hint("merge"), join_condition, "semi").select(
        "key", "node"
    )
    # Key each posting list by a hash of its members, so the many identical lists of near-duplicates collapse into one.
    list_window = Window.partitionBy("key")
    list_key = bit_xor(xxhash64("node")).over(list_window)
    list_size = count("*").over(list_window)
    return matched.select(
        "node", list_key.alias("key"), list_size.alias("list_size")
    ).distinct()


def _build_candidate_refiner(
    lines: DataFrame, sketches: DataFrame, similarity: Decimal
) -> CandidateRefiner:
    """Build a refiner that prunes pairs of lines that share a passage but are not similar.

    Long posting lists are split by the rare words of their lines. The number of matching words in a pair is bounded
    by each line's ``room``: its count of words at least as frequent as the rarest word the two share.
    """

    def reindex(postings: DataFrame) -> DataFrame:
        is_short = col("list_size") <= _SHORT_LIST_THRESHOLD
        short_list_postings = postings.where(is_short).selectExpr(
            "node", "key", "0 AS rarer"
        )
        max_edits = (col("size") - _matches(col("size"), similarity)).alias("edits")
        long_list_lines = filter_by_nodes(lines, postings.where(~is_short)).select(
            "node", "codes", max_edits
        )
        words = materialize(
            long_list_lines.select("node", inline(_word_frequencies("codes")), "edits")
        )
        with_counts = lookup(materialize(words.groupBy("key").count()), "key").join(
            words
        )
        cumulative_window = (
            Window.partitionBy("node")
            .orderBy("count", "key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        ranked = with_counts.withColumn(
            "rarer", F.sum("uses").over(cumulative_window) - col("uses")
        )
        rare_words = ranked.where("rarer <= edits AND count > 1")
        # Key each posting list by its largest group, so most lists from the same passage get the same key.
        passages = postings.where(~is_short).select("node", "largest").distinct()
        word_postings = rare_words.join(passages, "node").select(
            "node", xxhash64("largest", "key"), "rarer"
        )
        with_sketches = short_list_postings.union(word_postings).join(sketches, "node")
        return materialize(
            with_sketches.selectExpr(
                "node", "key", *_SKETCH_COLUMNS, "size - rarer AS room"
            )
        )

    passes_positional_filter = least("left.room", "right.room") >= greatest(
        "left.matches", "right.matches"
    )
    return CandidateRefiner(
        reindex, passes_positional_filter & _passes_sketch_filter(), kind=col("size")
    )


def _word_frequencies(codes_column: str) -> Column:
    """Return an array of a line's distinct word codes (``key``) and their occurrence counts (``uses``)."""

    def run_length_encode(sorted_codes: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            run_length = end - coalesce(get(ends, i - 1), lit(0))
            return struct(sorted_codes[end - 1].alias("key"), run_length.alias("uses"))

        run_ends = F.transform(
            sorted_codes,
            lambda code, i: when(~code.eqNullSafe(get(sorted_codes, i + 1)), i + 1),
        )
        return evaluate_once(
            array_compact(run_ends),
            lambda ends: F.transform(ends, partial(encode_run, ends)),
        )

    return evaluate_once(sort_array(codes_column), run_length_encode)


def _matches(max_length: Column, similarity: Decimal) -> Column:
    """Return the minimum number of unchanged words in the longer of two similar lines."""
    return ceil(max_length * lit(similarity)).cast("int")


def _encode_words_as_chars(codes_column: str) -> Column:
    """Encode a line as one character per word, so that ``levenshtein`` computes word-level edit distance.

    Each word is hashed to one of roughly a million supplementary code points.
    """
    code_points = F.transform(
        codes_column, lambda code: lpad(F.hex(code + 0x10000), 8, "0")
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _similar_pairs(
    lines: DataFrame, similarity: Decimal, pairs: DataFrame
) -> DataFrame:
    max_length = greatest(length("one_symbols"), length("other_symbols"))
    max_edits = max_length - _matches(max_length, similarity)
    distance = call_function(
        "levenshtein", col("one_symbols"), col("other_symbols"), max_edits
    )
    return join_pair_attributes(pairs, lines).where(distance >= 0)
