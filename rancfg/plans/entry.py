"""The site-report entry point: where the cell tables come from, whether to
save them, and the three reports over them.

``mode`` is ``"live"`` (build from a dump's tables), ``"latest"`` (the newest
saved snapshot of each technology after the floor date) or ``"dated"`` (the
snapshot of ``date``). With ``save_date`` a live pull is also saved as that
day's snapshot. LTE and 3G pick their snapshots independently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rancfg.plans import inventory, reports, umts
from rancfg.sources import snapshots as snap


def cell_tables(
    spark: SparkSession,
    mode: str,
    tables: Mapping[str, DataFrame] | None = None,
    store: str | None = None,
    date: dt.date | str | None = None,
    save_date: dt.date | str | None = None,
    after: dt.date | str = snap.LATEST_FLOOR,
    legacy: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The LTE inventory and 3G cell table for the chosen source. Snapshots
    come from the ``store``, or from the older flat files in the folder
    ``legacy``; of several files of one date the smallest name is read."""
    if mode == "live":
        if tables is None:
            raise ValueError("a live pull needs the source tables")
        lte, u3g = inventory.lte_inventory(tables), umts.umts_cells(tables)
        if save_date is not None:
            if store is None:
                raise ValueError("saving needs a snapshot store")
            snap.write_snapshot(lte, store, "LTE", save_date)
            snap.write_snapshot(u3g, store, "3G", save_date)
        return lte, u3g
    if mode not in ("latest", "dated"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "dated" and date is None:
        raise ValueError("a dated read needs a date")
    if legacy is not None:
        files = snap.snapshot_catalog(spark, legacy)
        chosen = snap.pick_latest(files, after) if mode == "latest" else snap.pick_date(files, date)
        lte, u3g = (snap.load_picked(spark, legacy, chosen, t) for t in ("LTE", "3G"))
        return lte.drop("file_name", snap.DATE_COL), u3g.drop("file_name", snap.DATE_COL)
    if store is None:
        raise ValueError("reading snapshots needs a snapshot store")
    saved = {tech: snap.read_snapshots(spark, store, tech) for tech in ("LTE", "3G")}
    if mode == "latest":
        picked = {t: snap.latest_snapshot(df, after).drop(snap.DATE_COL) for t, df in saved.items()}
    else:
        picked = {t: snap.select_snapshot(df, date) for t, df in saved.items()}
    return picked["LTE"], picked["3G"]


def site_reports(
    lte: DataFrame, u3g: DataFrame, sites: Iterable[str] | DataFrame | None = None
) -> dict[str, DataFrame]:
    """The IP list, hardware check and cell sheet of the sites."""
    return {
        "site_ips": reports.site_ips(lte, u3g, sites),
        "hardware_check": reports.hardware_check(lte, sites),
        "cell_sheet": reports.cell_sheet(lte, u3g, sites),
    }
