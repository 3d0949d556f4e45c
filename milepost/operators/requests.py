"""Plan one request per region or city for each scheduled run. URLs never contain a real API key."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS, WEATHER, Feed
from milepost.functions.text import forecast_request_url, incident_request_url
from milepost.functions.times import MICROS_PER_SECOND, micros_between, time_slot
from milepost.operators.cities import get_city_sites

REQUEST_KEY = ("request_key", "url", "tick_at")


@dataclass(frozen=True)
class Schedule:
    """One feed's ``ticks``, with their count and the first and last tick times in epoch microseconds."""

    ticks: DataFrame
    count: int
    first: int
    last: int

    @classmethod
    def of(cls, ticks: DataFrame, feed: Feed) -> "Schedule":
        """Build the schedule for ``feed`` from ``ticks``."""
        feed_ticks = get_feed_ticks(ticks, feed)
        micros = F.unix_micros("tick_at")
        return cls(
            feed_ticks,
            *[
                value or 0
                for value in feed_ticks.agg(
                    F.count("*"), F.min(micros), F.max(micros)
                ).first()
            ]
        )

    def spans_day(self, day: str) -> bool:
        """Check whether the UTC ``day``, e.g. ``2024-11-07``, is within the schedule's date range, inclusive."""
        first_day, last_day = (
            date(1970, 1, 1) + timedelta(microseconds=micros)
            for micros in (self.first, self.last)
        )
        return first_day <= date.fromisoformat(day) <= last_day

    def spans(self, column: str, grace_micros: int = 0) -> Column:
        """Check whether ``column`` is between the first tick and ``grace_micros`` after the last.

        The predicate is pushed down to the scan.
        """
        return F.col(column).between(
            *[
                F.timestamp_micros(F.lit(micros))
                for micros in (self.first, self.last + grace_micros)
            ]
        )


def get_feed_ticks(ticks: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct scheduled run times for ``feed``."""
    return ticks.filter(F.col("feed") == feed.name).select("tick_at").distinct()


def build_region_targets(regions: DataFrame, feed: Feed = INCIDENTS) -> DataFrame:
    """Return ``request_key, url`` for each region that has a bounding box."""
    return regions.filter("bounding_box IS NOT NULL").select(
        F.col("region").alias("request_key"),
        incident_request_url(feed.base_url, "bounding_box").alias("url"),
    )


def build_city_targets(cities: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Return ``request_key, url`` for each distinct site, using that site's coordinates."""
    url = forecast_request_url(feed.base_url, "lat", "lon")
    return (
        get_city_sites(cities)
        .select(F.col("city").alias("request_key"), url.alias("url"))
        .distinct()
    )


def fan_out_regions(
    regions: DataFrame, ticks: DataFrame, feed: Feed = INCIDENTS
) -> DataFrame:
    """Return one incident request per region and scheduled run."""
    return fan_out(build_region_targets(regions, feed), get_feed_ticks(ticks, feed))


def fan_out_cities(
    cities: DataFrame, ticks: DataFrame, feed: Feed = WEATHER
) -> DataFrame:
    """Return one forecast request per site and scheduled run."""
    return fan_out(build_city_targets(cities, feed), get_feed_ticks(ticks, feed))


def fan_out(targets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Cross join the targets with every ``tick_at``.

    Targets are hash-partitioned and the schedule is replicated to every partition. The partition count is fixed
    because Spark would otherwise coalesce partitions based on the size of the small inputs, not of their product.
    """
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = targets.withColumn(
        "_lane", F.pmod(F.hash(*targets.columns), F.lit(num_partitions))
    )
    replicated = ticks.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    bucketed, replicated = (
        df.repartitionById(num_partitions, "_lane") for df in (bucketed, replicated)
    )
    return bucketed.join(replicated.hint("merge"), "_lane").drop("_lane")


def join_responses_to_ticks(
    responses: DataFrame, ticks: DataFrame, feed: Feed
) -> DataFrame:
    """Join each response to the ticks at, or less than one polling interval before, its fetch time."""
    interval = feed.interval_seconds
    slot = time_slot("tick_at", interval)
    return (
        responses.withColumn("_slot", time_slot("fetched_at", interval))
        .join(ticks.withColumn("_slot", F.explode(F.array(slot, slot + 1))), "_slot")
        .filter(
            micros_between("tick_at", "fetched_at").between(
                0, interval * MICROS_PER_SECOND - 1
            )
        )
        .drop("_slot")
    )
