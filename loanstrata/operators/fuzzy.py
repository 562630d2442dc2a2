"""Fuzzy string matching by edit distance, using an equi-join instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
)


def fuzzy_join(
    texts: DataFrame,
    text_col: str,
    candidates: DataFrame,
    candidate_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows where ``text_col`` is within ``max_edits`` edits of ``candidate_col``, and add ``distance``.

    Each candidate is split into ``max_edits + 1`` segments. A match must contain at least one segment unchanged,
    shifted by at most ``max_edits`` positions, so only those texts are compared (Li, Deng, Wang and Feng,
    "Pass-Join", 2011). The number of join keys per row is independent of string length. A pair is
    returned once per shared segment.
    """

    def explode_range(first: int, last: int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            floor((col("_index") + step) * col("_length") / (max_edits + 1))
            for step in (0, 1)
        )
        return substr(column, greatest(start + shift, lit(0)) + 1, end - start)

    segments = candidates.withColumns(
        {"_length": length(candidate_col), "_index": explode_range(0, max_edits)}
    ).withColumn("_piece", extract_segment(candidate_col, lit(0)))
    probes = (
        texts.withColumn("_longer", explode_range(-max_edits, max_edits))
        .withColumns(
            {
                "_length": length(text_col) + col("_longer"),
                "_index": explode_range(0, max_edits),
            }
        )
        .withColumn("_shift", explode_range(-max_edits, max_edits))
        .withColumn("_piece", extract_segment(text_col, col("_shift")))
    )
    return (
        probes.join(segments, ["_length", "_index", "_piece"])
        .select(
            *texts.columns,
            *candidates.columns,
            levenshtein(text_col, candidate_col, max_edits).alias("distance")
        )
        .where(col("distance") >= 0)
    )
