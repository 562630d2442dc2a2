"""Spark pipelines that turn raw loan-event CSV files into clean tables, credit-risk marts and quality reports."""

import sys

from pyspark import cloudpickle

from loanstrata.lake import Lake
from loanstrata.session import build_session

__all__ = ["Lake", "build_session"]

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
