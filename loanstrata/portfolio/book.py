"""Aging, customer exposure, largest defaults and concentration risk for open loans.

The ``loans`` argument is the result of :func:`loanstrata.operators.events.open_loans`: one row per loan.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, when

from loanstrata.functions.numbers import total
from loanstrata.functions.risk import arrears_bucket, balance_at_risk, is_in_default
from loanstrata.operators.events import open_loans, with_region_attributes
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.running import with_row_number
from loanstrata.operators.top import top_n_per_key
from loanstrata.schema import REGION_ATTRIBUTES
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize


def compute_aging(loans: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute loan count, balance and balance share per arrears bucket within each macro region and risk segment."""
    buckets = (
        with_region_attributes(loans, regions)
        .groupBy(*REGION_ATTRIBUTES, arrears_bucket().alias("bucket"))
        .agg(F.count("*").alias("loans"), F.sum("outstanding_balance").alias("balance"))
    )
    segment_balance = F.sum("balance").over(Window.partitionBy(*REGION_ATTRIBUTES))
    return buckets.withColumn("balance_share", col("balance") / segment_balance)


def exposure_by_customer(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts and balances per customer. Loans with a null customer id form one group.

    ``linked_balance`` is the cross-default exposure: the balance of performing loans whose customer is in default.
    """
    in_default = is_in_default()
    customer_in_default = isnotnull("customer_id") & bool_or(in_default)
    performing_balance = total(when(~in_default, col("outstanding_balance")))
    return loans.groupBy("customer_id").agg(
        F.count("*").alias("loans"),
        count_if(in_default).alias("loans_in_default"),
        F.sum("outstanding_balance").alias("total_balance"),
        F.sum(balance_at_risk()).alias("balance_at_risk"),
        when(customer_in_default, performing_balance)
        .otherwise(0.0)
        .alias("linked_balance"),
        F.max("days_past_due").alias("worst_dpd"),
    )


def largest_defaults(loans: DataFrame, regions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` defaulted loans by balance in each macro region, breaking ties by loan id."""
    defaulted_loans = with_region_attributes(loans.where(is_in_default()), regions)
    with_sort_key = defaulted_loans.withColumn("shortfall", -col("outstanding_balance"))
    return top_n_per_key(
        with_sort_key, ["macro_region"], ["shortfall", "loan_id"], count, "position"
    ).select(
        "macro_region",
        "position",
        "loan_id",
        "customer_id",
        "days_past_due",
        col("outstanding_balance").alias("balance_at_risk"),
    )


def compute_concentration(loans: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute customer concentration metrics for each macro region's balance.

    ``hhi`` is the Herfindahl-Hirschman index (sum of squared customer shares), ``top_share`` is the share of the
    top 1% of customers (count rounded up), and ``gini`` is the Gini coefficient. All three are exact.
    """
    exposures = materialize(
        with_region_attributes(loans.where(isnotnull("customer_id")), regions)
        .groupBy("macro_region", "customer_id")
        .agg(F.sum("outstanding_balance").alias("exposure"))
    )
    ranked = with_row_number(
        exposures, ["exposure", "customer_id"], keys=["macro_region"], name="rank"
    )
    ranked_with_counts = LookupTable(
        exposures.groupBy("macro_region").count(), "macro_region"
    ).join(ranked)

    exposure = col("exposure")
    rank = col("rank")
    customer_count = col("count")
    total_exposure = F.sum("exposure")
    return ranked_with_counts.groupBy("macro_region").agg(
        F.count("*").alias("customers"),
        total_exposure.alias("total_balance"),
        (F.sum(exposure * exposure) / total_exposure / total_exposure).alias("hhi"),
        (
            F.sum(when((customer_count - rank) * 100 < customer_count, exposure))
            / total_exposure
        ).alias("top_share"),
        (
            F.sum((2 * rank - customer_count - 1) * exposure)
            / F.count("*")
            / total_exposure
        ).alias("gini"),
    )


def portfolio_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the open loans into arrears buckets, by macro region and risk segment."""
    extract = Extract(spark, data_dir)
    return compute_aging(open_loans(extract.events()), extract.regions())


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the open loans by customer, including cross-default exposure."""
    return exposure_by_customer(open_loans(Extract(spark, data_dir).events()))


def top_loans_at_risk(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the largest loans currently in default in each macro region, for the collections team."""
    extract = Extract(spark, data_dir)
    return largest_defaults(open_loans(extract.events()), extract.regions(), count)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer concentration of open loan balances in each macro region."""
    extract = Extract(spark, data_dir)
    return compute_concentration(open_loans(extract.events()), extract.regions())
