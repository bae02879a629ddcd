"""Typed scans of the landed report tables.

Each raw table is one Parquet dataset named after the table inside a data
folder.  Scans always use the declared schema, so a drifted file fails fast
instead of silently changing types, and Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wattgrid.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class MarketReports:
    """The raw report tables of one market, scanned lazily on first use.

    Build it from a folder with :meth:`from_dir`, or hand in DataFrames
    directly (tests, streams, other storage) through ``frames``.
    """

    spark: SparkSession
    data_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "MarketReports":
        return cls(spark=spark, data_dir=data_dir)

    @classmethod
    def from_report_files(cls, spark: SparkSession, files_dir: str,
                          lookup_dir: str | None = None) -> "MarketReports":
        """Report tables read from a folder of landed report files.

        The gas sheet and the technology lookup come from ``lookup_dir``
        (Parquet tables) when given.
        """
        from wattgrid.sources.files import read_report_folder
        return cls(spark=spark, data_dir=lookup_dir, frames=read_report_folder(spark, files_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.data_dir is None:
                raise KeyError(f"no frame or folder for table {name}")
            self.frames[name] = read_table(self.spark, self.data_dir, name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "MarketReports":
        """A copy with some tables swapped for the given DataFrames."""
        merged = dict(self.frames)
        merged.update(frames)
        return MarketReports(spark=self.spark, data_dir=self.data_dir, frames=merged)

    @property
    def load(self) -> DataFrame:
        return self.table("load_reports")

    @property
    def wind(self) -> DataFrame:
        return self.table("wind_reports")

    @property
    def lmp(self) -> DataFrame:
        return self.table("lmp_reports")

    @property
    def mix_daily(self) -> DataFrame:
        return self.table("mix_daily_reports")

    @property
    def mix_yearly(self) -> DataFrame:
        return self.table("mix_yearly_reports")

    @property
    def offers(self) -> DataFrame:
        return self.table("offer_reports")

    @property
    def gas(self) -> DataFrame:
        return self.table("gas_prices")

    @property
    def unit_types(self) -> DataFrame:
        return self.table("unit_types")
