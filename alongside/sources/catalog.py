"""Output tables registered in the Spark catalog so that they can be queried with SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alongside.sources.table import MonthlyTable

LABEL_PREFIX = "label."


def open_target(spark: SparkSession, target: str, schema: StructType) -> MonthlyTable:
    """Open a monthly table by path or by catalog name ('DATABASE.TABLE' or the name of an existing table)."""
    match = re.fullmatch(r"(?:([A-Za-z_]\w*)\.)?[A-Za-z_]\w*", target)
    if match and (
        spark.catalog.tableExists(target)
        or match[1]
        and spark.catalog.databaseExists(match[1])
    ):
        return CatalogTable(spark, target, schema)
    return MonthlyTable(spark, target, schema)


class CatalogTable(MonthlyTable):
    """A monthly table whose catalog entry is synced after every successful write.

    The entry stores the column comments, the table description as its comment, each label as the property
    'label.KEY', and the full run metadata as 'alongside.run'. New tables are created under the database location.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        if spark.catalog.tableExists(name):
            details = {
                row[0]: row[1]
                for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            }
            if "Location" not in details:
                raise ValueError(f"{name} is a view, which cannot be written to")
            path = details["Location"]
        else:
            database, table = name.split(".")
            path = f"{spark.catalog.getDatabase(database).locationUri}/{table}"
        super().__init__(spark, path, schema)
        self.name = name

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame | None,
        properties: Mapping | None = None,
    ) -> None:
        super().replace(partitions, rows, properties)
        self._register()
        self._describe()

    def _register(self) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()} COMMENT {_quote_sql_string(field.metadata['comment'])}"
            for field in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({self.layout.partition} string COMMENT 'UTC month of {self.time}, as yyyy-MM.') "
            f"LOCATION {_quote_sql_string(self.path)}"
        )
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def _describe(self) -> None:
        props = {
            LABEL_PREFIX + key: value
            for key, value in self.properties.get("labels", {}).items()
        }
        props |= {
            "alongside.run": json.dumps(self.properties),
            "comment": self.properties.get("description", ""),
        }
        assignments = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in props.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignments})")
        for key, _ in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect():
            if key.startswith(LABEL_PREFIX) and key not in props:
                self.spark.sql(
                    f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ({_quote_sql_string(key)})"
                )


def _quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal. Opening braces are escaped so Spark does not substitute '${name}'."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
