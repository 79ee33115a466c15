"""Read raw tables by their declared schema and stage them.

Staging is a projection per table: no shuffle, filters pushed into the
Parquet scan, and only the declared columns read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerloom.sources.schemas import ENTITIES, RAW_SCHEMAS, RAW_TABLES, SHARED_TABLES, staged_type


class SchemaMismatch(ValueError):
    """A raw file holds a declared column in a type that cannot be staged."""


@dataclass(frozen=True)
class CatalogTables:
    """Raw tables in the session's catalog: ``names`` gives full names, all others are ``prefix`` and the raw name."""

    prefix: str = ""
    names: Mapping[str, str] = field(default_factory=dict)

    def name(self, table: str) -> str:
        return self.names.get(table, f"{self.prefix}{table}")


@dataclass(frozen=True)
class CompanyFolders:
    """Raw tables of many companies, each in a folder of its own: ``<root>/<company>/<table>.parquet``."""

    root: str


Location = str | CatalogTables | CompanyFolders | Mapping[str, str | CatalogTables]


def raw_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """The files read by the columns of all of them, or None if they hold a column in different types.

    Spark reads the files' footers in parallel, and no rows.
    """
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read every file under ``path`` by the columns of all of them.

    Spark otherwise takes one file's schema for all, and a file that differs fails late or reads as NULL.
    Here a file that holds a declared column in another type than the files before it raises
    ``SchemaMismatch`` with its name; it is found by halving the list of files.
    """
    found = _merged(spark, [path])
    if found is not None:
        return found
    files = sorted(unquote(file) for file in spark.read.schema(RAW_SCHEMAS[table]).parquet(path).inputFiles())
    fits, fails = 1, len(files)
    while fails - fits > 1:
        middle = (fits + fails) // 2
        if _merged(spark, files[:middle]) is None:
            fails = middle
        else:
            fits = middle
    suspects = [files[fails - 1], files[0]]
    for file in suspects:
        try:
            conform(spark.read.parquet(file), table)
        except SchemaMismatch as error:
            raise SchemaMismatch(f"{file}: {error}") from None
    raise SchemaMismatch(f"{suspects[0]}: holds a column of {table} in another type than the files before it")


def _open(spark: SparkSession, location: str | CatalogTables | CompanyFolders, table: str) -> DataFrame:
    if isinstance(location, CatalogTables):
        return spark.table(location.name(table))
    if isinstance(location, CompanyFolders):
        rows = read_checked(spark, raw_path(f"{location.root.rstrip('/')}/*", table), table)
        folder = F.regexp_extract("_metadata.file_path", rf"([^/]+)/{table}\.parquet(/|$)", 1)
        # file paths are URL-encoded, but for plus signs
        return rows.withColumn("source_relation", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))
    return spark.read.parquet(raw_path(location, table))


def _landed(spark: SparkSession, location: str | CatalogTables | CompanyFolders, table: str) -> DataFrame:
    """The landed rows of a table; a kind that shares a table is filtered from it in the scan."""
    if table not in SHARED_TABLES:
        return _open(spark, location, table)
    landed, column, kind, document_id = SHARED_TABLES[table]
    rows = _open(spark, location, landed).where(F.col(column) == kind)
    if table == "transfers":
        return rows.withColumnRenamed("total_amount", "amount")
    if table == "tax_agencies":
        return rows.withColumnRenamed("name", "display_name")
    return live(rows).withColumnRenamed("document_id", document_id) if document_id else rows


def read_raw(spark: SparkSession, location: Location, table: str) -> DataFrame:
    """Read one raw table, conformed to its declared schema.

    ``location`` is a folder holding ``<table>.parquet`` for every company,
    ``CatalogTables``, ``CompanyFolders``, or a mapping from company tag to
    folder or catalog.  ``CompanyFolders`` reads all companies in one scan and
    tags rows by their folder; a mapping needs one scan per company, for
    companies whose tables differ in type, and stacks them by column name.
    """
    if not isinstance(location, Mapping):
        return conform(_landed(spark, location, table), table)
    parts = []
    for company, path in location.items():
        df = _landed(spark, path, table).withColumn("source_relation", F.lit(company))
        parts.append(conform(df, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compatible(found: DataType, declared: DataType, name: str) -> bool:
    if found == declared:
        return True
    is_id = name == "id" or name.endswith("_id")
    if is_id and isinstance(found, (IntegralType, FractionalType, DecimalType, StringType)):
        return True
    if isinstance(declared, NumericType) and isinstance(found, NumericType):
        return True
    if isinstance(declared, TimestampType) and isinstance(found, (TimestampType, TimestampNTZType)):
        return True
    if isinstance(declared, DateType) and isinstance(found, DateType):
        return True
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``table`` in staged types.

    Missing declared columns become typed NULLs; extra columns are dropped;
    a present column of an incompatible type raises ``SchemaMismatch``.
    Ids become the decimal text of the integer ('12', never '12.0').
    """
    declared: StructType = RAW_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        target = staged_type(f.name, f.dataType)
        if f.name not in found:
            cols.append(F.lit(None).cast(target).alias(f.name))
            continue
        src = found[f.name]
        if not _compatible(src, f.dataType, f.name):
            raise SchemaMismatch(f"{table}.{f.name}: found {src.simpleString()}, declared {f.dataType.simpleString()}")
        c = F.col(f.name)
        if isinstance(target, StringType) and isinstance(src, (FractionalType, DecimalType)):
            c = c.cast("bigint")
        cols.append(c.cast(target).alias(f.name))
    return df.select(*cols)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted: ``_deleted`` false or NULL."""
    return df.where(~F.coalesce(F.col("_deleted"), F.lit(False)))


def latest_versions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the latest by ``order`` (descending, NULLs last).

    For sources that deliver several versions of a record.  The window is
    partitioned by the record key, so a partition holds the versions of one
    record.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def stage(df: DataFrame, table: str) -> DataFrame:
    """Staged form of a conformed raw table: key renamed, deletes dropped."""
    spec = ENTITIES[table]
    out = live(df) if spec.soft_delete else df
    if spec.key:
        out = out.withColumnRenamed("id", spec.key)
    return out


@dataclass
class Sources:
    """Staged tables of one build, by raw table name.

    Tables given in ``tables`` are used as they are; others are staged on
    first use through ``loader``, so a report only reads the tables it needs.
    """

    tables: dict[str, DataFrame] = field(default_factory=dict)
    loader: Callable[[str], DataFrame] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.loader is None:
                raise KeyError(name)
            self.tables[name] = self.loader(name)
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables or self.loader is not None

    def all_tables(self, names=None) -> dict[str, DataFrame]:
        """Every table of ``names`` (all raw tables by default), staging them as needed."""
        return {t: self[t] for t in (names or RAW_TABLES)}


def load_raw(spark: SparkSession, location: Location, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Conformed raw tables (deleted rows still present)."""
    return {t: read_raw(spark, location, t) for t in tables}


def stage_all(raw: Mapping[str, DataFrame]) -> Sources:
    """Stage every raw table in ``raw``."""
    return Sources({t: stage(df, t) for t, df in raw.items()})


def load_sources(spark: SparkSession, location: Location) -> Sources:
    """Staged tables under ``location``, each read on first use."""
    return Sources({}, lambda t: stage(read_raw(spark, location, t), t))


def read_staged(spark: SparkSession, folder: str, tables=RAW_TABLES) -> Sources:
    """Staged tables written earlier by ``write_staged``."""
    return Sources({t: spark.read.parquet(f"{folder.rstrip('/')}/{t}") for t in tables})


def write_staged(sources: Sources, folder: str) -> None:
    """Write one staged Parquet table per entity under ``folder``."""
    for t, df in sources.tables.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{t}")


def staging_summary(raw: Mapping[str, DataFrame], staged: Sources) -> DataFrame:
    """Rows read and rows kept per raw table and company."""
    parts = []
    for t, df in raw.items():
        read = df.groupBy("source_relation").agg(F.count(F.lit(1)).alias("rows_read"))
        kept = staged[t].groupBy("source_relation").agg(F.count(F.lit(1)).alias("rows_staged"))
        parts.append(
            read.join(kept, "source_relation", "left").select(
                F.lit(t).alias("entity"),
                "source_relation",
                F.col("rows_read").cast("bigint"),
                F.coalesce(F.col("rows_staged"), F.lit(0)).cast("bigint").alias("rows_staged"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
