"""The six staged tables as written: rows, bad lines and the state of their files, published together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattgrid.operators.frames import releasing
from wattgrid.plans import catalog, staging
from wattgrid.sources.published import published
from wattgrid.sources.tables import MarketReports, table_path


@dataclass(frozen=True)
class StagedTable:
    """How a staged table is made: its rows, its bad lines if it can have any, and the kinds of reports behind it."""

    rows: Callable[[MarketReports], DataFrame]
    tables: tuple[str, ...]
    kinds: tuple[str, ...] = ()
    bad_lines: Callable[[MarketReports], DataFrame] | None = None


STAGED = {
    "load": StagedTable(staging.load_series, ("load_reports",), ("load",), staging.load_quarantine),
    "wind": StagedTable(staging.wind_series, ("wind_reports",), ("wind",), staging.wind_quarantine),
    "lmp": StagedTable(staging.hub_prices, ("lmp_reports",), ("lmp",)),
    "mix": StagedTable(staging.generation_mix, ("mix_daily_reports", "mix_yearly_reports"), ("mix_daily", "mix_yearly"),
                       staging.mix_quarantine),
    "offers": StagedTable(staging.offer_summary, ("offer_reports",), ("offers",), staging.offer_quarantine),
    "gas": StagedTable(staging.gas_series, ("gas_prices",)),
}


def write_together(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``folder/<name>``, side by side as most are small."""
    with ThreadPoolExecutor(len(tables)) as pool:
        for written in [pool.submit(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()]:
            written.result()


def write_staged(reports: MarketReports, name: str, folder: str) -> None:
    """Write staged table ``name``: ``rows``, ``bad_lines`` with their files, and ``status`` of each file."""
    table = STAGED[name]
    with releasing():
        parts = {"rows": table.rows(reports)}
        if table.bad_lines is not None:
            parts["bad_lines"] = table.bad_lines(reports)
        if table.kinds:
            parts["status"] = catalog.report_status(reports, kinds=table.kinds)
        write_together(parts, folder)


def staged_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of staged table ``name``, written first unless it is there for the same report files."""
    # the calendar of expected files ends with the load reports
    inputs = dict.fromkeys([*STAGED[name].tables, *(["load_reports"] if STAGED[name].kinds else [])])
    return published(spark, f"staged-{name}", [table_path(data_dir, table) for table in inputs],
                     lambda folder: write_staged(MarketReports.from_dir(spark, data_dir), name, folder))
