"""The warehouse: a target folder whose tables and views are published in schemas of the Spark catalog."""

import re
from collections.abc import Iterable, Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.functions.text import quote_literal
from scorebook.sinks.catalog import CatalogTable
from scorebook.sinks.folders import (
    VERSION,
    TableFolder,
    qualify_path,
    find,
    new_temp_path,
    partition_name,
)

PRODUCTION = "prod"

# Warehouse layers. In production, each maps to a schema of the same name.
RAW = "raw"
LANDING = "landing"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"
AUDIT = "audit"

# An audit-layer view that records which target backs an environment's schemas.
TARGET_VIEW = "published_target"
SCRATCH_PREFIX = "scratch_"

# The column that ``Warehouse.replace_tables`` uses to route rows.
DESTINATION = "destination"


class Warehouse:
    """Publishes tables and views for one environment.

    A table is replaced by writing a new folder and then updating its catalog location. Readers see either the old or
    the new version, never a mix, and running queries can still read the old files.

    Args:
        target: The root folder for all tables. Defaults to a new folder under the checkpoint root. Once an explicit
            target has published to the environment's schemas, runs without a target use ``scratch_<schema>`` instead.
        environment: Outside ``prod``, every layer goes to ``personal_schema`` instead of its own schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        environment: str = PRODUCTION,
        personal_schema: str | None = None,
    ):
        if environment != PRODUCTION:
            if not personal_schema:
                raise ValueError(
                    f"Environment {environment!r} needs a personal schema."
                )
            if personal_schema.lower() in (
                RAW,
                LANDING,
                STAGING,
                INTERMEDIATE,
                MART,
                AUDIT,
            ):
                raise ValueError(f"Schema {personal_schema!r} belongs to production.")
        self.spark = spark
        self.target = qualify_path(
            spark, str(target) if target else new_temp_path(spark, "warehouse")
        )
        self._personal_schema = (
            None if environment == PRODUCTION else _validate_identifier(personal_schema)
        )
        self._must_claim = bool(target)
        self._claiming = Lock()
        is_claimed = not target and spark.catalog.tableExists(
            f"{self._personal_schema or AUDIT}.{TARGET_VIEW}"
        )
        self._prefix = SCRATCH_PREFIX if is_claimed else ""

    def schema(self, layer: str) -> str:
        """Return the catalog schema for a layer in this environment."""
        return self._prefix + (self._personal_schema or layer)

    def name(self, layer: str, table: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.schema(layer)}.{_validate_identifier(table)}"

    def folder(self, layer: str, table: str, kind: str = VERSION) -> TableFolder:
        """Return the folder that stores a table's files."""
        return TableFolder(
            self.spark,
            f"{self.target}/{self.schema(layer)}/{_validate_identifier(table)}",
            kind,
        )

    def has_table(self, layer: str, table: str) -> bool:
        """Return whether ``replace_table`` has written the table to the target."""
        return self.folder(layer, table).latest() is not None

    def version(self, layer: str, table: str) -> str | None:
        """Return a version ID that changes on every full or partial replace, or None if the target lacks the table."""
        location = self.folder(layer, table).latest()
        return location and location.rpartition("=")[2]

    def made_from(self, layer: str, table: str) -> dict[str, str | None]:
        """Return the input versions recorded by a table's latest write."""
        folder = self.folder(layer, table)
        return folder.made_from(folder.latest())

    def require(self, layer: str, tables: Iterable[str]) -> None:
        """Raise ``FileNotFoundError`` if any of the tables is missing from the target."""
        if missing := sorted(
            self.name(layer, table)
            for table in tables
            if not self.has_table(layer, table)
        ):
            raise FileNotFoundError(
                f"Not published in {self.target}: {', '.join(missing)}. Run a build first."
            )

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a published table or view."""
        return self.spark.table(self.name(layer, table))

    def replace_view(self, layer: str, view: str, query: str) -> DataFrame:
        """Publish a view over other catalog objects and return it."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._prepared_name(layer, view)} AS {query}"
        )
        return self.read(layer, view)

    def replace_table(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: Mapping[str, str | None] | None = None,
    ) -> DataFrame:
        """Fully replace a table and return the written data. The catalog lists partition columns last.

        ``made_from`` records the ``version`` of each input table that ``df`` was computed from.
        """
        location = self.folder(layer, table).write(
            df, None, partition_by, made_from=made_from
        )
        return self._publish(layer, table, df.schema, location, partition_by)

    def replace_seasons(
        self, layer: str, table: str, df: DataFrame, start: int, end: int
    ) -> DataFrame:
        """Replace an inclusive range of year partitions and return the whole table.

        The table must have been partitioned by year in ``replace_table``. Years in the range with no rows are emptied,
        rows outside it are ignored, and other partitions are untouched. Once all seasons are written, the catalog is
        updated one partition at a time.
        """
        self.require(layer, [table])
        folder = self.folder(layer, table)
        if find(self.spark, folder.latest(), "*.parquet"):
            raise ValueError(
                f"{self.name(layer, table)} is not stored by season. Replace it in full."
            )
        if df.schema.simpleString() != folder.schema_of(folder.latest()).simpleString():
            raise ValueError(
                f"The columns of {self.name(layer, table)} have changed. Replace it in full."
            )
        existing = folder.current_partitions().keys() & {
            partition_name("year", year) for year in range(start, end + 1)
        }
        folder.write(
            df.where(df.year.between(start, end)),
            None,
            ["year"],
            existing,
            partial=True,
        )
        return self.reopen(layer, table)

    def replace_tables(
        self, layer: str, group: str, df: DataFrame, tables: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Replace several tables in one pass over ``df`` and return all written data.

        Each row is routed to the table named in its DESTINATION column. ``tables`` maps each table to its columns; a
        table with no rows is published empty. ``group`` names the folder that the tables share.
        """
        subdirs = {
            table: partition_name(DESTINATION, _validate_identifier(table))
            for table in tables
        }
        location = self.folder(layer, group).write(
            df, None, [DESTINATION], subdirs.values()
        )
        schema = df.schema
        for table, columns in tables.items():
            self.register(
                layer,
                table,
                StructType([schema[name] for name in columns]),
                f"{location}/{subdirs[table]}",
            )
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)

    def reopen(self, layer: str, table: str) -> DataFrame:
        """Publish and return a table's latest state in the target, which another session may have written."""
        folder = self.folder(layer, table)
        versions = folder.in_force()
        if not versions:
            raise FileNotFoundError(
                f"{self.name(layer, table)} has not been built in {self.target}."
            )
        location, *partial_versions = versions.values()
        if partial_versions:
            return self._publish_seasons(layer, table, location)
        partition_by = {
            path.rpartition("/")[2].partition("=")[0]
            for path in find(self.spark, location, "*=*")
        }
        return self._publish(
            layer, table, folder.schema_of(location), location, list(partition_by)
        )

    def register(
        self,
        layer: str,
        table: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> CatalogTable:
        """Register existing Parquet files as a table. The caller is responsible for registering its partitions."""
        catalog_table = CatalogTable(self.spark, self._prepared_name(layer, table))
        catalog_table.point_at(location, schema, partition_by)
        return catalog_table

    def _publish(
        self,
        layer: str,
        table: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str],
    ) -> DataFrame:
        catalog_table = CatalogTable(self.spark, self._prepared_name(layer, table))
        catalog_table.point_at(
            location, schema, partition_by, list_partitions=not partition_by
        )
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)

    def _publish_seasons(self, layer: str, table: str, base_path: str) -> DataFrame:
        """Publish the full version at ``base_path`` together with the season partitions replaced since."""
        folder = self.folder(layer, table)
        schema = folder.schema_of(base_path)
        seasons = folder.current_partitions()
        catalog_table = self.register(layer, table, schema, base_path, ["year"])
        catalog_table.start_listing_partitions()
        catalog_table.add_partitions(seasons)
        catalog_table.move_partitions(
            {
                name: path
                for name, path in seasons.items()
                if not path.startswith(base_path)
            }
        )
        return folder.read(schema, seasons.values())

    def _prepared_name(self, layer: str, table: str) -> str:
        """Ensure the schema exists and return the qualified name. First records an explicit target in TARGET_VIEW."""
        with self._claiming:
            if self._must_claim:
                self._create_schema(AUDIT)
                target_query = f"SELECT {quote_literal(self.target)} AS target"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name(AUDIT, TARGET_VIEW)} AS {target_query}"
                )
                self._must_claim = False
        self._create_schema(layer)
        return self.name(layer, table)

    def _create_schema(self, layer: str) -> None:
        schema = self.schema(layer)
        if not self.spark.catalog.databaseExists(schema):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_literal(f'{self.target}/{schema}')}"
            )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a table or schema: use a letter, then letters, digits and underscores."
        )
    return name
