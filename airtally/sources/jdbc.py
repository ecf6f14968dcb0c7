"""Read and write external database tables over JDBC. The caller supplies the URL and credentials."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.airtally.jdbc."
BATCH_ROWS = 1000

# URL parameter that creates the database on first use, keyed by JDBC URL prefix.
_CREATE_IF_ABSENT = {
    "jdbc:derby:": "create=true",
    "jdbc:mysql:": "createDatabaseIfNotExist=true",
    "jdbc:mariadb:": "createDatabaseIfNotExist=true",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection options such as user and password, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database named by ``spark.airtally.jdbc.url``, ``.connections`` and other options.

        Without an address, it is the in-memory database that ships with Spark. That one is visible
        to a single process only, so it serves for trying the export out on one machine.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options and not spark.sparkContext._jsc.isLocal():
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        url = options.pop("url", "jdbc:derby:memory:airtally")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @property
    def creating_url(self) -> str:
        """The JDBC URL with a create-if-not-exists parameter, if the driver supports one."""
        for prefix, create_param in _CREATE_IF_ABSENT.items():
            if self.url.startswith(prefix) and create_param not in self.url:
                separator = (
                    ";" if prefix == "jdbc:derby:" else "&" if "?" in self.url else "?"
                )
                return self.url + separator + create_param
        return self.url

    def write_table(
        self, df: DataFrame, name: str, column_types: str | None = None
    ) -> None:
        """Overwrite a table using batched inserts over parallel connections.

        In Derby, nulls cannot be written to a string column that ``column_types`` declares as VARCHAR.
        """
        writer = df.write.format("jdbc").options(
            **self.options,
            url=self.creating_url,
            dbtable=name,
            batchsize=BATCH_ROWS,
            numPartitions=self.connections,
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode("overwrite").save()

    def read_table(
        self, spark: SparkSession, name: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate in ``predicates``."""
        properties = {
            **self.options,
            "preferTimestampNTZ": "true",
            "fetchsize": str(BATCH_ROWS),
        }
        return spark.read.jdbc(
            self.url, name, predicates=list(predicates) or None, properties=properties
        )

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using this database's JDBC dialect."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)
