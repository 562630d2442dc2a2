"""Working space that every executor can reach and that survives the loss of any of them."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanstrata.session import is_local, preferred_settings
from loanstrata.sources.files import OwnFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[str, OwnFolder] = {}
_scoped_dir: ContextVar[OwnFolder | None] = ContextVar("scoped_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. It lasts as long as the application, or its scope."""
    return f"{_scoped_dir.get() or _get_application_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the scratch space that the block uses when it ends, as work that repeats for ever must."""
    folder = OwnFolder(spark, str(_get_application_dir(spark)), "scope")
    token = _scoped_dir.set(folder)
    try:
        yield
    finally:
        _scoped_dir.reset(token)
        folder.remove()


def _get_application_dir(spark: SparkSession) -> OwnFolder:
    application = spark.sparkContext.applicationId
    if application not in _application_dirs:
        folder = OwnFolder(spark, get_checkpoint_dir(spark), "loanstrata")
        folder.remove_at_exit()
        _application_dirs[application] = folder
    return _application_dirs[application]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local session may go without one."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and cut their lineage.

    They are stored as Parquet, so later steps read only the columns they need, and Spark plans joins
    from their real size.
    """
    return _stored(rows, scratch_path(rows.sparkSession, "rows"))


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job of many steps, whose first argument is a table, leave nothing on disk but its result.

    The shuffle files of each step go when the step ends, and the job's scratch tables when the job does.
    """

    @wraps(job)
    def run(table: DataFrame, /, *arguments: object, **options: object) -> DataFrame:
        spark = table.sparkSession
        path = scratch_path(spark, job.__name__.strip("_"))
        with scratch_scope(spark), preferred_settings(
            spark, {_SHUFFLE_CLEANUP_KEY: "true"}
        ):
            return _stored(job(table, *arguments, **options), path)

    return run


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
