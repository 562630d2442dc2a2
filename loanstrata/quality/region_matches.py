"""Data quality audit of the join between events and the region lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, upper, when

from loanstrata.functions.numbers import total
from loanstrata.functions.text import strip
from loanstrata.operators.fuzzy import fuzzy_join
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2


def audit_region_join(
    events: DataFrame, regions: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return the event count, total balance, lookup row count and ``status`` of each region in either table.

    The status is ``unused``, ``unmatched``, ``multiplied`` or ``matched``. For an unmatched region, ``suggestion``
    is the closest lookup region within ``max_edits``, ignoring case and surrounding whitespace.
    """
    totals = events.groupBy("region").agg(
        count("*").alias("events"), F.sum("outstanding_balance").alias("balance")
    )
    lookup_keys = regions.select("region", lit(1).alias("listed"))
    counts = materialize(
        totals.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            total("events").alias("events"),
            total("balance").alias("total_balance"),
            count("listed").alias("lookup_rows"),
        )
    )

    lookup_rows = col("lookup_rows")
    normalized_region = upper(strip("region"))
    unmatched = counts.where(lookup_rows == 0).select(
        "region", normalized_region.alias("written")
    )
    candidates = counts.where(lookup_rows > 0).select(
        col("region").alias("known"), normalized_region.alias("meant")
    )
    suggestions = (
        fuzzy_join(unmatched, "written", candidates, "meant", max_edits)
        .groupBy("region")
        .agg(min_by("known", struct("distance", "known")).alias("suggestion"))
    )
    status = (
        when(col("events") == 0, "unused")
        .when(lookup_rows == 0, "unmatched")
        .when(lookup_rows > 1, "multiplied")
        .otherwise("matched")
    )
    return counts.withColumn("status", status).join(suggestions, "region", "left")


def region_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report regions with missing or duplicate lookup matches, the affected balance and suggested corrections."""
    extract = Extract(spark, data_dir)
    return audit_region_join(extract.events(), extract.regions())
