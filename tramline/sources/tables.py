"""Typed loading of the transit tables.

``load_tables`` returns a :class:`Tables` mapping from table name to a lazily
read DataFrame with the declared schema. Nothing is read until a job touches
a table, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .registers import REGISTERS, register_rows
from .schemas import OPERATIONAL_TABLES, TABLES

# The operational extract and the registers that come with it.
ALL_TABLES = OPERATIONAL_TABLES + tuple(REGISTERS)


class SchemaMismatch(ValueError):
    """A file lacks a declared column or holds it in another type."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def verify_schema(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> None:
    """Fail unless the file holds every declared column with its declared type.

    Only file metadata is read. Extra columns are allowed and ignored.
    """
    found = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = []
    for col in TABLES[name].columns:
        if col.name not in found:
            problems.append(f"missing column {col.name}")
        elif found[col.name] != col.dtype:
            problems.append(f"{col.name} is {found[col.name].simpleString()}, "
                            f"declared {col.dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               verify: bool = True) -> DataFrame:
    """Read one table with its declared schema, never inferring it."""
    if verify:
        verify_schema(spark, path, name, fmt)
    return spark.read.schema(TABLES[name].schema).format(fmt).load(path)


class Tables(Mapping):
    """Name → DataFrame for one snapshot of the data model.

    Tables are read on first access. ``replace`` returns a copy in which some
    tables are swapped for other DataFrames (for example the result of an
    operation), which is how chained jobs see each other's output.
    """

    def __init__(self, spark: SparkSession, root: str | None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, verify: bool = True,
                 names: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.verify = verify
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)
        self._files: dict[str, DataFrame] = {}
        # Tables that can be read from ``root``: by default the operational extract.
        self.names = tuple(names) if names is not None else (OPERATIONAL_TABLES if root else ())

    def has(self, name: str) -> bool:
        """Whether the table is supplied or readable (registers may be absent)."""
        return name in self._frames or name in self.names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            if name in REGISTERS:
                self._frames[name] = register_rows(name, self.file(REGISTERS[name].file))
            else:
                self._frames[name] = read_table(self.spark, table_path(self.root, name, self.fmt),
                                                name, self.fmt, self.verify)
        return self._frames[name]

    def file(self, name: str) -> DataFrame:
        """A file that holds several registers, as it is."""
        if name not in self._files:
            self._files[name] = self.spark.read.format(self.fmt).load(table_path(self.root, name, self.fmt))
        return self._files[name]

    def supplied(self, name: str) -> bool:
        """Whether the table was given as a DataFrame instead of being read from ``root``."""
        return name in self._given

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def unique(self, name: str, *columns: str) -> DataFrame:
        """The key and ``columns`` (default: all) of a feed, with repeated rows kept once (feeds deliver repeats).

        Rows with one key are copies of each other, so no other column is needed to tell rows apart.
        """
        rows = self[name]
        return (rows.select(*dict.fromkeys([*TABLES[name].key, *columns])) if columns else rows).distinct()

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {name: self._frames[name] for name in self._given} | frames
        return Tables(self.spark, self.root, self.fmt, merged, self.verify, self.names).with_files(**self._files)

    def with_files(self, **files: DataFrame) -> "Tables":
        """A copy that reads registers from ``files`` instead of those under ``root``."""
        given = {name: self._frames[name] for name in self._given}
        copy = Tables(self.spark, self.root, self.fmt, given, self.verify, self.names)
        copy._files = self._files | files
        return copy


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet", verify: bool = True,
                names: tuple[str, ...] | None = None) -> Tables:
    """IO entry point: a typed, lazily loaded view of the tables under ``root``.

    ``names`` lists the tables to use (default: the twelve operational tables;
    ``ALL_TABLES`` adds the registers); tables that are not listed count as absent.
    """
    return Tables(spark, root, fmt, verify=verify, names=names)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables supplied directly as DataFrames (tests, streams, chained jobs)."""
    return Tables(spark, None, frames=frames)


def typed_row_counts(spark: SparkSession, root: str, fmt: str = "parquet",
                     names: tuple[str, ...] = OPERATIONAL_TABLES) -> DataFrame:
    """Read each table with its declared schema, register it as a view of its name and count its rows.

    The counts are computed by one Spark job over the union of the scans; each
    scan reads no column at all, only row-group metadata where the format
    allows it.
    """
    db = load_tables(spark, root, fmt)
    for n in names:
        db[n].createOrReplaceTempView(n)
    parts = [db[n].groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
