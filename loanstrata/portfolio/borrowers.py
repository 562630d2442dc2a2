"""Borrower groups: connected components of customers linked by shared loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from loanstrata.operators.components import least_connected
from loanstrata.operators.lookup import LookupTable
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize


def find_connected_customers(events: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of customers linked by shared loans.

    ``group_id`` is the minimum customer id in the group. A customer with no shared loans forms a group of one.
    """
    customer_loans = materialize(
        events.where(isnotnull("customer_id"))
        .select("customer_id", "loan_id")
        .distinct()
    )
    # Linking each loan's customers to its minimum customer id connects them without generating every pair.
    joint_loans = (
        customer_loans.where(isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(F.min("customer_id").alias("lead"), count("*").alias("customers"))
        .where(col("customers") > 1)
    )
    edges = LookupTable(materialize(joint_loans), "loan_id").join(customer_loans)
    components = least_connected(edges.select("customer_id", "lead")).toDF(
        "customer_id", "root"
    )

    # Attribute each loan to its sole or lead borrower to avoid double counting.
    is_lead_borrower = isnotnull("loan_id") & (
        coalesce("lead", "customer_id") == col("customer_id")
    )
    loan_counts = edges.groupBy("customer_id").agg(
        count_if(is_lead_borrower).alias("loans")
    )
    members = materialize(
        loan_counts.join(components, "customer_id", "left").withColumn(
            "group_id", coalesce("root", "customer_id")
        )
    )
    group_stats = (
        members.groupBy("group_id")
        .agg(count("*").alias("size"), F.sum("loans").alias("all_loans"))
        .where(col("size") > 1)
    )
    return (
        LookupTable(group_stats, "group_id")
        .join(members)
        .selectExpr(
            "customer_id",
            "group_id",
            "coalesce(size, 1) AS group_customers",
            "coalesce(all_loans, loans) AS group_loans",
        )
    )


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers who are connected through shared loans, to assess their combined exposure."""
    return find_connected_customers(Extract(spark, data_dir).events())
