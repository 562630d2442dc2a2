"""Storage paths for each layer of the data lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Lake:
    """Directory layout under a root path on any file system that Spark supports.

    ``mounts`` overrides the paths of individual tables, for input that another system owns::

        Lake("s3a://risk/lake", mounts={"silver/region_reference": "s3a://master-data/regions"})
    """

    root: str
    mounts: Mapping[str, str] = field(default_factory=dict)

    def landing(self, source: str) -> str:
        """Return the landing directory for a source's CSV files."""
        return self._locate(f"landing/{source}")

    def bronze(self, table: str) -> str:
        """Return the path of a Bronze table: raw string records with lineage, partitioned by ingest date."""
        return self._locate(f"bronze/{table}")

    def silver(self, table: str) -> str:
        """Return the path of a Silver table: cleaned and typed rows."""
        return self._locate(f"silver/{table}")

    def valid(self, table: str) -> str:
        """Return the path for Silver rows that pass every quality rule."""
        return self._locate(f"silver/valid/{table}")

    def quarantine(self, table: str) -> str:
        """Return the path for rows quarantined by a quality check."""
        return self._locate(f"silver/quarantine/{table}")

    def rejects(self, table: str) -> str:
        """Return the path for rows rejected because their merge key is missing."""
        return self._locate(f"silver/rejects/{table}")

    def mart(self, name: str) -> str:
        """Return the path of a Gold data mart."""
        return self._locate(f"gold/marts/{name}")

    def report(self, name: str) -> str:
        """Return the path of a run report table."""
        return self._locate(f"reports/{name}")

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self._locate(f"checkpoints/{stream}")

    def _locate(self, relative_path: str) -> str:
        return self.mounts.get(
            relative_path, f"{self.root.rstrip('/')}/{relative_path}"
        )
