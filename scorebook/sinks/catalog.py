"""Catalog entries for Parquet files. All tables are external, so no statement here modifies data files."""

from collections.abc import Collection, Mapping, Sequence
from itertools import takewhile
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from scorebook.functions.text import quote_literal
from scorebook.session import configured
from scorebook.sinks.folders import NULL_PARTITION

# This session setting determines, at table creation time, whether the catalog tracks the table's partitions.
_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"
_creation_lock = Lock()


class CatalogTable:
    """An external table in the catalog. Partitions are identified by folder name, such as ``year=2024``.

    Attributes:
        is_new: Whether ``point_at`` created the table, in which case it has no registered partitions yet.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.is_new = False

    def point_at(
        self,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        list_partitions: bool = True,
    ) -> None:
        """Create the table at ``location`` or update its location in place. A schema change drops and recreates it.

        Without ``list_partitions``, readers use partition discovery, so all partitions switch atomically. A table with
        catalog-tracked partitions is recreated when its location changes, since none of them is under the new path.
        """
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        column_order = [
            *(column for column in column_types if column not in partition_by),
            *partition_by,
        ]
        columns = [(column, column_types[column]) for column in column_order]
        if self.spark.catalog.tableExists(self.name):
            info, current_columns = self._describe()
            if info.get("Type") != "EXTERNAL":
                raise ValueError(
                    f"{self.name} exists and is not an external table, so it is left as it is."
                )
            if current_columns == columns and _is_same_location(
                info["Location"], location
            ):
                self.spark.catalog.refreshTable(self.name)
                return
            if current_columns == columns and not (
                partition_by and (list_partitions or _has_catalog_partitions(info))
            ):
                self._alter(f"SET LOCATION {quote_literal(location)}")
                return
            self.spark.sql(f"DROP TABLE {self.name}")
        columns_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        ddl = f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partitioning} LOCATION {quote_literal(location)}"
        with _creation_lock, configured(
            self.spark, {} if list_partitions else {_MANAGE_PARTITIONS_CONF: "false"}
        ):
            self.spark.sql(ddl)
        self.is_new = True

    def start_listing_partitions(self) -> None:
        """Recover partitions unless the catalog already tracks them, so that each can be relocated individually."""
        if not _has_catalog_partitions(self._describe()[0]):
            self._alter("RECOVER PARTITIONS")

    def partitions(self) -> set[str]:
        """Return the partitions registered in the catalog."""
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Register new partitions. Existing partitions keep their location."""
        if locations:
            clauses = (
                f"{_partition_clause(name)} LOCATION {quote_literal(folder)}"
                for name, folder in locations.items()
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def move_partitions(self, locations: Mapping[str, str]) -> None:
        """Update partition locations, adding any partitions that are not registered yet."""
        for name in self.partitions().intersection(locations):
            self._alter(
                f"{_partition_clause(name)} SET LOCATION {quote_literal(locations[name])}"
            )
        self.add_partitions(locations)

    def keep_partitions(self, names: Collection[str]) -> None:
        """Drop all partitions except ``names`` from the catalog."""
        if stale := self.partitions().difference(names):
            self._alter(f"DROP {', '.join(map(_partition_clause, stale))}")

    def _describe(self) -> tuple[dict[str, str], list[tuple[str, str]]]:
        """Return the table's metadata and columns. Uses DESCRIBE because reading the table would list all its files."""
        rows = [
            row[:2]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        ]
        return dict(rows), list(
            takewhile(lambda row: row[0] and not row[0].startswith("#"), rows)
        )

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {action}")


def _has_catalog_partitions(table_info: Mapping[str, str]) -> bool:
    return table_info.get("Partition Provider") == "Catalog"


def _is_same_location(catalog_location: str, location: str) -> bool:
    """Compare two URIs. Without an authority, the catalog uses three slashes and the file system uses one."""
    return catalog_location.replace(":///", ":/", 1) == location.replace(
        ":///", ":/", 1
    )


def _partition_clause(name: str) -> str:
    pairs = (part.split("=") for part in name.split("/"))
    terms = (
        f"{column} = {'NULL' if value == NULL_PARTITION else quote_literal(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(terms)})"
