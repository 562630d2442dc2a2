"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from loanstrata.sources.staging import overwrite


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_while_publishing() -> Iterator[None]:
    """Crash the next rewrite after old rows are deleted but before most new rows are written."""

    def partial_overwrite(
        df: DataFrame, path: str, partition_by: str | None, whole_table: bool
    ) -> None:
        overwrite(df.limit(1), path, partition_by, whole_table)
        raise SimulatedCrash

    with patch("loanstrata.sources.staging.overwrite", partial_overwrite):
        yield


def drop_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit, as if the stream crashed between writing and committing its last batch."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
