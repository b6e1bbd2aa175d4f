"""Choosing releases: the current one, its predecessor period, and snapshot names.

The release catalog (``fleet_releases``) has one row per published monthly file, so these
lookups read a tiny control table and return plain ids to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Release:
    release_id: int
    dataset: str
    snapshot_year: int
    snapshot_month: int
    content_md5: str

    @property
    def snapshot(self) -> str:
        return snapshot_name_py(self.dataset, self.snapshot_year, self.snapshot_month)


def snapshot_name_py(dataset: str, year: int, month: int) -> str:
    """``frota-municipal``, 2024, 7 gives ``frota_municipal_2024_07``."""
    return f"{dataset.replace('-', '_')}_{year:04d}_{month:02d}"


def snapshot_name(dataset: Column, year: Column, month: Column) -> Column:
    """Column version of :func:`snapshot_name_py`."""
    return F.format_string("%s_%04d_%02d", F.translate(dataset, "-", "_"), year, month)


def _release(row) -> Release:
    return Release(
        int(row["release_id"]),
        row["dataset"],
        int(row["snapshot_year"]),
        int(row["snapshot_month"]),
        row["content_md5"],
    )


def get_release(releases: DataFrame, release_id: int) -> Release:
    rows = releases.where(F.col("release_id") == F.lit(release_id)).limit(1).collect()
    if not rows:
        raise ValueError(f"unknown release {release_id}")
    return _release(rows[0])


def latest_release(releases: DataFrame) -> Release:
    """The release with the greatest ``published_at`` (then the greatest id)."""
    row = releases.orderBy(F.col("published_at").desc(), F.col("release_id").desc()).first()
    if row is None:
        raise ValueError("the release catalog is empty")
    return _release(row)


def predecessor_release(releases: DataFrame, current: Release) -> Release | None:
    """A release of the latest period strictly before ``current``'s period.

    Gaps are skipped over; among releases of that period the earliest published (then the
    lowest id) is taken.  Only releases of the same dataset count.
    """
    period = F.col("snapshot_year") * 100 + F.col("snapshot_month")
    cur_period = current.snapshot_year * 100 + current.snapshot_month
    row = (
        releases.where((F.col("dataset") == F.lit(current.dataset)) & (period < F.lit(cur_period)))
        .orderBy(period.desc(), F.col("published_at").asc(), F.col("release_id").asc())
        .first()
    )
    return _release(row) if row is not None else None
