"""Column profiling and type inference for raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
)

from loanstrata.functions.numbers import percent, total
from loanstrata.functions.parsing import infer_text_type
from loanstrata.functions.text import quoted
from loanstrata.schema import LINEAGE_COLUMNS

# English and Spanish column name tokens that indicate a date or time.
TIME_NAME_TOKENS = ("date", "time", "ts", "timestamp", "fecha", "hora")


@dataclass(frozen=True)
class TypeInferenceRules:
    """Type inference settings for string columns. Share thresholds are fractions of the non-blank values."""

    numeric_share: float = 0.9
    timestamp_share: float = 0.8
    time_words: Sequence[str] = TIME_NAME_TOKENS
    day_first: bool = False
    keep_as_text: Sequence[str] = ()


def payload_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to ``column_name`` and string ``value`` rows, so one expression can process every column."""
    string_df = df.selectExpr(
        *keep,
        *(f"CAST({quoted(name)} AS STRING) AS {quoted(name)}" for name in columns),
    )
    return string_df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )


def profile_columns(df: DataFrame, day_first: bool = False) -> DataFrame:
    """Profile each payload column with exact counts, in a single scan that shuffles only the counts.

    Returns ``column_name``, ``rows``, ``non_null``, ``non_blank``, ``numbers``, ``integers``, ``times``,
    ``booleans``, and the derived ``null_pct``, ``numeric_ratio`` and ``timestamp_ratio``.
    """
    payload_cols = payload_columns(df)
    type_counts = (
        cells(df, payload_cols)
        .groupBy("column_name", infer_text_type(col("value"), day_first).alias("kind"))
        .count()
    )
    # Report every column even if the table is empty.
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(payload_cols)).alias("column_name")
    )

    def count_values(*value_types: str) -> Column:
        return total(when(col("kind").isin(*value_types), col("count")))

    row_count = total("count")
    counts = (
        type_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            row_count.alias("rows"),
            (row_count - count_values("null")).alias("non_null"),
            (row_count - count_values("null", "blank")).alias("non_blank"),
            count_values("integer", "fraction").alias("numbers"),
            count_values("integer").alias("integers"),
            count_values("time").alias("times"),
            count_values("boolean").alias("booleans"),
        )
    )
    return counts.withColumns(
        {
            "null_pct": percent(col("rows") - col("non_null"), col("rows")),
            "numeric_ratio": try_divide("numbers", "non_blank"),
            "timestamp_ratio": try_divide("times", "non_blank"),
        }
    )


def infer_types(
    df: DataFrame, rules: TypeInferenceRules = TypeInferenceRules()
) -> DataFrame:
    """Return the profile of each payload column with its ``inferred_type`` and the ``reason`` for it.

    All-null columns get the type ``dropped``. Non-string columns keep their declared type.
    """
    declared_types = {field.name: field.dataType.simpleString() for field in df.schema}
    fixed_types = {
        name: dtype
        for name, dtype in declared_types.items()
        if dtype != "string" or name in rules.keep_as_text
    }
    fixed_type = try_element_at(
        map_from_arrays(lit(list(fixed_types)), lit(list(fixed_types.values()))).cast(
            "map<string, string>"
        ),
        col("column_name"),
    )
    numeric_type = when(col("integers") == col("numbers"), "bigint").otherwise("double")
    has_time_token = arrays_overlap(
        split("column_name", "_"), lit(list(rules.time_words))
    )

    def make_result(dtype: Column | str, reason: str) -> Column:
        return struct(lit(dtype).alias("inferred_type"), lit(reason).alias("reason"))

    inference = (
        when(col("non_null") == 0, make_result("dropped", "all_null"))
        .when(fixed_type.isNotNull(), make_result(fixed_type, "declared"))
        .when(col("non_blank") == 0, make_result("string", "all_blank"))
        .when(
            col("numeric_ratio") >= rules.numeric_share,
            make_result(numeric_type, "numeric_ratio"),
        )
        .when(
            col("timestamp_ratio") >= rules.timestamp_share,
            make_result("timestamp", "timestamp_ratio"),
        )
        .when(
            has_time_token & (col("times") > 0),
            make_result("timestamp", "name_keyword"),
        )
        .when(col("booleans") == col("non_blank"), make_result("boolean", "true_false"))
        .otherwise(make_result("string", "text"))
    )
    return profile_columns(df, rules.day_first).select("*", inline(array(inference)))
