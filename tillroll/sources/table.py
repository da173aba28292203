"""Table definitions with explicit schemas. Reads never rely on schema inference."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WRITERS_PER_PARTITION = 4


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `key` identifies a row for upserts. `sort_by` sorts the table globally, or within each file
    if `partition_by` is set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def per(self, series_key: str) -> "Table":
        """Return a multi-series variant of this table, with one series per `series_key`."""
        return replace(
            self,
            name=f"{self.name}_by_{series_key}",
            columns={series_key: "string", **self.columns},
            key=(series_key, *self.key),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Select the declared columns; raise `SchemaError` on a missing column or type mismatch."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaError(f"Not a valid {self.name} table: {'; '.join(errors)}")
        return df.select(*self.columns)

    def arrange(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Repartition and sort for writing. Partitions are salted and skewed ones split further.

        Set `clustered` to skip the rebalance and only sort. It assumes rows are already evenly
        distributed across tasks, with few table partitions per task.
        """
        if not self.partition_by:
            return df.orderBy(*self.sort_by) if self.sort_by else df
        sort_cols = (*self.partition_by, *self.sort_by)
        if clustered:
            return df.sortWithinPartitions(*sort_cols)
        return (
            df.withColumn(
                "_salt", F.pmod(F.xxhash64(*sort_cols), F.lit(WRITERS_PER_PARTITION))
            )
            .hint("rebalance", *self.partition_by, "_salt")
            .drop("_salt")
            .sortWithinPartitions(*sort_cols)
        )

    def from_records(
        self, spark: SparkSession, records: Iterable[Mapping]
    ) -> DataFrame:
        """Create a DataFrame with this schema from a few records (metrics, model parameters)."""
        schema = StructType.fromDDL(self.ddl)
        return spark.createDataFrame(
            pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
        )
