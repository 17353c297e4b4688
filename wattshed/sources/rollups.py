"""Rollup tables with one row of aggregates per meter and time bucket."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattshed.clock import DAY, HOUR, WEEK, parse_duration
from wattshed.operators.rollups import add_totals, meter_power_from_rollup
from wattshed.policies import METER_LOOKBACK, POLICIES, RefreshPolicy
from wattshed.schemas import BUCKET_TOTALS
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable, FileLayout, read_table_settings


class RollupTable(ChunkedTable):
    """A rollup for one bucket width, with its refresh policy stored in the table settings.

    Appended totals are merged into the existing totals for the same meter and bucket.

    A refresh rewrites whole chunks. The chunk interval defaults to a day for sub-hourly buckets
    and a week otherwise; large, frequently refreshed fleets benefit from a shorter interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        policy: RefreshPolicy,
        interval: timedelta | None = None,
    ):
        interval = interval or (DAY if policy.width < HOUR else WEEK)
        layout = FileLayout(("meter_id", "bucket"))
        settings = {"refresh_policy": policy.to_settings()}
        super().__init__(
            spark,
            path,
            BUCKET_TOTALS,
            "bucket",
            interval,
            layout,
            settings,
            combine=add_totals,
        )
        self.policy = policy

    @classmethod
    def open(cls, spark: SparkSession, path: str | Location) -> Self:
        """Open the existing rollup at ``path`` using its stored refresh policy."""
        settings = read_table_settings(spark, path)
        if "refresh_policy" not in settings:
            raise ValueError(f"the table at {path} is not a rollup")
        policy = RefreshPolicy.from_settings(settings["refresh_policy"])
        return cls(spark, path, policy, parse_duration(settings["chunk_interval"]))

    def meter_series(self, as_of: datetime, meter_id: str) -> DataFrame:
        """Return a meter's mean power over this rollup's lookback window, ordered by bucket."""
        width = self.policy.width
        totals = self.scan(as_of - METER_LOOKBACK[width])
        return meter_power_from_rollup(totals, width, as_of, meter_id).orderBy("bucket")


def rollup_tables(
    spark: SparkSession,
    folder: str | Location,
    policies: Iterable[RefreshPolicy] = POLICIES,
) -> list[RollupTable]:
    """Return the rollups in ``folder``, by default ``15_minutes``, ``1_hour`` and ``1_day``.

    Existing tables use their stored policy. Missing tables are returned without being created.
    """

    def get_table(policy: RefreshPolicy) -> RollupTable:
        path = Location(spark, folder) / policy.name
        try:
            return RollupTable.open(spark, path)
        except FileNotFoundError:
            return RollupTable(spark, path, policy)

    return [get_table(policy) for policy in policies]
