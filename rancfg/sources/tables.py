"""Reading the configuration tables.

The ten tables of a configuration dump are read with their declared schemas.
Parquet (or any file format Spark reads) is the normal path; ``read_jdbc``
pulls a table straight from the relational source in parallel slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancfg.operators.objects import object_keys
from rancfg.session import saved
from rancfg.sources.schemas import PARAMETER_TABLES, REGISTRY, SOURCE_SCHEMAS


class Tables(Mapping[str, DataFrame]):
    """Lazily opened source tables of one dump, keyed by lower-case name.

    Each table is opened on first use with its declared schema. Opening is
    cheap (no data is read until an action), but keeping one DataFrame per
    table lets Spark see the same scan wherever a table is used twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        suffix: str = ".parquet",
        overrides: Mapping[str, DataFrame] | None = None,
        keyed: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._keyed: DataFrame | None = keyed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        name = name.lower()
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = (
                self.spark.read.format(self.fmt)
                .schema(SOURCE_SCHEMAS[name])
                .load(self.path(name))
            )
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by given DataFrames."""
        merged = {**self._frames, **{k.lower(): v for k, v in frames.items()}}
        keyed = None if REGISTRY in merged.keys() - self._frames.keys() else self._keyed
        return Tables(self.spark, self.root, self.fmt, self.suffix, merged, keyed)

    def keyed_objects(self) -> DataFrame:
        """The registry with its DN ids (see ``object_keys``)."""
        if self._keyed is None:
            self._keyed = object_keys(self[REGISTRY])
        return self._keyed

    def with_keyed_objects(self, partitions: int | None = None) -> "Tables":
        """A copy whose keyed registry is computed once and kept.

        The registry's DN ids are read once and written to the session's
        checkpoint folder. Every builder of a job then joins to the few columns
        it needs of that copy instead of re-reading the long DNs.
        """
        keyed = materialized_keys(self[REGISTRY], partitions)
        return Tables(self.spark, self.root, self.fmt, self.suffix, self._frames, keyed)


def materialized_keys(registry: DataFrame, partitions: int | None = None) -> DataFrame:
    """The keyed registry (``object_keys``) computed once and saved in the
    session's checkpoint folder; by as many tasks as read the registry, or by
    ``partitions`` tasks."""
    return saved(object_keys(registry.repartition(partitions) if partitions else registry))


def read_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """The source tables stored as ``<root>/<name>.parquet`` (or another format)."""
    suffix = f".{fmt}" if fmt in ("parquet", "orc", "csv", "json") else ""
    return Tables(spark, root, fmt, suffix)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame to a source table's declared schema, matching names
    case-insensitively; a source that hands back decimals or upper-case
    names comes out typed exactly as the builders expect."""
    schema = SOURCE_SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name)
        if src is None and field.name in ("co_gid", "obj_gid", "conf_id"):
            raise ValueError(f"{name} has no column {field.name}")
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    conf_id: int | None = None,
    fetchsize: int = 10000,
) -> DataFrame:
    """Read one source table over JDBC in ``num_partitions`` parallel slices.

    Slices are ranges of the object id (``co_gid`` or ``obj_gid``); give
    ``bounds`` as the id range to spread them evenly (Spark does not filter
    rows by the bounds, it only uses them to cut the ranges). For parameter
    tables a given ``conf_id`` is applied as a filter that Spark sends to the
    database; by default all configurations are read. Credentials and the driver class come in ``properties`` from
    the caller. The result is cast to the declared schema.
    """
    key = "co_gid" if name == REGISTRY else "obj_gid"
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", name.upper())
        .option("fetchsize", str(fetchsize))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is not None:
        reader = (
            reader.option("partitionColumn", key.upper())
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.load()
    if conf_id is not None and name in PARAMETER_TABLES:
        raw = raw.where(F.col("conf_id") == conf_id)  # before the cast, or it stays here
    return conform(raw, name)


def land_tables(
    tables: Mapping[str, DataFrame],
    out_root: str,
    names: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> list[str]:
    """Write source tables to ``<out_root>/<name>.<fmt>`` for later jobs.

    Each table is written by its own distributed job into a new folder (an
    existing one is an error). Returns the written paths.
    """
    written = []
    for name in names or list(SOURCE_SCHEMAS):
        path = f"{out_root.rstrip('/')}/{name}.{fmt}"
        conform(tables[name], name).write.format(fmt).save(path)
        written.append(path)
    return written
