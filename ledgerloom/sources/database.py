"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import tomllib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.staging import is_local, create_scratch_folder
from ledgerloom.schema import Table

URL_SETTING = "spark.ledgerloom.jdbcUrl"
CONNECTIONS_SETTING = "spark.ledgerloom.jdbcConnections"
CONNECTIONS_FILE_SETTING = "spark.ledgerloom.connectionsFile"

_DEFAULT_CONNECTIONS = 4
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `properties` holds Spark JDBC data source options, such as credentials."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Database:
        """Load a named connection from the TOML file at `spark.ledgerloom.connectionsFile`.

        The `[name]` table holds the `url` and any other properties, such as `user` and `password`.
        """
        path = spark.conf.get(CONNECTIONS_FILE_SETTING, None)
        if not path:
            raise ValueError(
                f"set {CONNECTIONS_FILE_SETTING} to the file that describes {name}"
            )
        content = spark.read.text(path, wholetext=True).first()
        settings = tomllib.loads(content.value if content else "").get(name, {})
        if "url" not in settings:
            raise ValueError(f"{path} has no url for the connection {name}")
        return cls(
            spark,
            settings.pop("url"),
            {key: str(value) for key, value in settings.items()},
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database at `spark.ledgerloom.jdbcUrl`, or an embedded one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM. Remote executors cannot access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would parse the leading slashes of `file:///folder` as a server address.
        db_dir = Path(create_scratch_folder(spark, "database").removeprefix("file:"))
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true")

    @property
    def connections(self) -> int:
        """The maximum number of tasks that may use the database concurrently."""
        return int(self.spark.conf.get(CONNECTIONS_SETTING, str(_DEFAULT_CONNECTIONS)))

    def refill(self, table: Table, df: DataFrame) -> None:
        """Atomically replace the contents of the database table with `df`.

        An existing table keeps its types, keys, indexes and grants; a missing one is created with
        the declared column widths. Rows are written in parallel to a staging table, then copied to
        the target in a single transaction. The staging row count is validated first because a task
        retried after its commit writes duplicate rows.
        """
        df = df.select(*table.columns)
        properties = dict(self.properties)
        schema_writer = df.limit(0).write
        if column_types := ", ".join(
            f"{f.name} VARCHAR({f.width})" for f in table.fields if f.width
        ):
            schema_writer = schema_writer.option("createTableColumnTypes", column_types)
        schema_writer.jdbc(self.url, table.name, mode="ignore", properties=properties)

        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quote_identifier = dialect.quoteIdentifier
        column_mapping = {name.lower(): name for name in self.read(table.name).columns}
        target_cols = ", ".join(
            quote_identifier(column_mapping.get(name, name)) for name in table.columns
        )
        source_cols = ", ".join(map(quote_identifier, table.columns))
        staging_table = f"ledgerloom_{uuid.uuid4().hex[:16]}"
        df.limit(0).write.jdbc(self.url, staging_table, properties=properties)
        try:
            writer = df.repartition(self.connections).write.option(
                "batchsize", _JDBC_BATCH_SIZE
            )
            writer.jdbc(self.url, staging_table, mode="append", properties=properties)
            if (
                self.read(f"(SELECT count(*) n FROM {staging_table}) counted").first()[
                    0
                ]
                != df.count()
            ):
                raise RuntimeError(
                    f"some rows for {table.name} were written twice; run it again"
                )
            self.execute(
                f"DELETE FROM {table.name}",
                f"INSERT INTO {table.name} ({target_cols}) SELECT {source_cols} FROM {staging_table}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        jvm = self.spark._jvm
        java_properties = jvm.java.util.Properties()
        java_properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, java_properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def read(self, source: str) -> DataFrame:
        """Read a small table or aliased subquery over a single connection."""
        return self.spark.read.jdbc(self.url, source, properties=dict(self.properties))

    def query(self, sql: str, split_by: str) -> DataFrame:
        """Run `sql` in the database as a parallel read partitioned on the integer column `split_by`.

        Tables created by `refill` have case-sensitive column names, so quote them.
        """
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        subquery = f"({sql}) answer"
        properties = dict(self.properties)
        bounds_query = f'(SELECT min("{split_by}") low, max("{split_by}") high FROM {subquery}) bounds'
        lower_bound, upper_bound = self.read(bounds_query).first()
        return reader.jdbc(
            self.url,
            subquery,
            split_by,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
            properties=properties,
        )
