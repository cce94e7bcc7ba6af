"""Persisted history of each hub's region."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.analytics.regions import hub_region_history
from scanhouse.schemas import BIGINT, DATE, BOOLEAN, STRING, build_schema
from scanhouse.sources.files import Folder
from scanhouse.sources.versions import VersionedOutput

_SCHEMA = build_schema(
    hub_id=BIGINT,
    hub_code=STRING,
    region=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)


class RegionHistory:
    """A Type 2 slowly changing dimension (SCD) of hub regions.

    The change log is maintained manually and entries can arrive weeks late, so any validity interval may
    need to be split retroactively. The table is small, so it is fully rebuilt as a new version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionedOutput(Folder(spark, root), _SCHEMA)

    def rebuild(self, hubs: DataFrame, changes: DataFrame) -> None:
        self._versions.add(hub_region_history(hubs, changes))

    def read(self) -> DataFrame:
        _, history = self._versions.latest()
        return history
