"""Entry points that run each analysis on the raw records in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardworks.analyses import (
    addresses,
    backlog,
    demand,
    incidents,
    nearby,
    places,
    redistricting,
    repeats,
    resolution,
    sketches,
    status_history,
)
from wardworks.analyses.places import POINT
from wardworks.analyses.repeats import COMPLAINT_KEYS
from wardworks.inputs import read_maps, read_raw, read_requests
from wardworks.models.calendar import FIRST_DAY, build_calendar
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.lifecycle import replay_lifecycle
from wardworks.models.staging import current_requests, last_load_time, stage
from wardworks.models.wards import with_ward_map
from wardworks.storage.scratch import create_scratch_dir
from wardworks.storage.tables import overwrite_table

# Timestamp for the point-in-time query in `requests_as_of`.
AS_OF_TIME = datetime(2025, 7, 15)


def _get_report_day(spark: SparkSession, data_dir: str) -> date:
    """Return the latest load date. With no loads the report is empty, so the fallback date is arbitrary."""
    last_load = last_load_time(read_raw(spark, data_dir))
    return last_load.date() if last_load else FIRST_DAY


def _read_requests_with_ward_map(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return with_ward_map(
        read_requests(spark, data_dir, "ward_id", *columns), read_maps(spark, data_dir)
    )


def resolution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median days to complete pothole and graffiti requests per area, year over year."""
    raw = read_raw(spark, data_dir)
    requests = current_requests(raw, ["sr_type", "status", *LOCATION.matched_on])
    return resolution.resolution_trend(LOCATION.as_reported(requests, raw))


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail completion times per service type and year."""
    requests = read_requests(spark, data_dir, "sr_type", "status")
    return resolution.resolution_percentiles(requests)


def slowest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five areas with the longest median completion time per service type."""
    requests = read_requests(spark, data_dir, "sr_type", "community_area_id", "status")
    return resolution.slowest_areas(requests)


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of requests still open after a day, week, month, quarter and year, per service type."""
    requests = read_requests(spark, data_dir, "sr_type")
    return resolution.closure_survival(requests, _get_report_day(spark, data_dir))


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank service types by the share of requests that repeat at the same address within three days."""
    raw = read_raw(spark, data_dir)
    requests = current_requests(raw, [*COMPLAINT_KEYS, *SERVICE_TYPE.matched_on])
    return repeats.repeat_complaints(SERVICE_TYPE.as_reported(requests, raw))


def window_repeat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with the previous request of the same type and address, and a repeat flag."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS)
    return repeats.flag_repeats(
        requests.select("sr_number", *COMPLAINT_KEYS, "created_date")
    )


def repeat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated complaints into episodes."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS, "status")
    return repeats.repeat_episodes(requests)


def duplicate_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's duplicate flag with the three-day rule, per service type."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS, "is_duplicate")
    return repeats.flag_agreement(repeats.flag_repeats(requests))


def top_repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten addresses with the most repeats in each ward."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS, "ward_id")
    return repeats.top_repeat_addresses(repeats.flag_repeats(requests))


def recurrence_after_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each completed request to the next complaint of the same type and address to detect failed repairs."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS, "status")
    return repeats.find_recurrences(requests)


def redistricting_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ward's request volume under the old and new maps."""
    return redistricting.volume_shift(_read_requests_with_ward_map(spark, data_dir))


def ward_reassignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses reassigned from each old ward to each new ward."""
    return redistricting.reassignment_flows(
        _read_requests_with_ward_map(spark, data_dir, "street_address")
    )


def redistricting_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's requests per day in the year before and the year after the new map took effect."""
    requests = read_requests(spark, data_dir, "ward_id")
    return redistricting.daily_rates(requests, read_maps(spark, data_dir))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's daily backlog up to the latest load."""
    requests = read_requests(spark, data_dir, "owner_department")
    return backlog.daily_backlog(requests, _get_report_day(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of open requests per ward and department as of the latest load."""
    requests = read_requests(spark, data_dir, "ward_id", "owner_department", "status")
    return backlog.backlog_aging(requests, _get_report_day(spark, data_dir))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of created and closed requests."""
    requests = read_requests(spark, data_dir)
    calendar = overwrite_table(
        build_calendar(spark), create_scratch_dir(spark, "dim_date")
    )
    return demand.calendar_activity(requests, calendar)


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, completion and distinct addresses by year, department and service type, with subtotals."""
    requests = read_requests(
        spark, data_dir, *COMPLAINT_KEYS, "owner_department", "status", "is_duplicate"
    )
    return demand.volume_rollup(requests)


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request volume by weekday and hour for each channel."""
    requests = read_requests(
        spark,
        data_dir,
        "origin",
        "created_hour",
        "created_day_of_week",
        "created_month",
    )
    return demand.weekday_hour_demand(requests)


def origin_mix_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each area's channel mix."""
    requests = read_requests(spark, data_dir, "community_area_id", "origin")
    return demand.origin_mix(requests)


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a service type's volume spikes above its trailing four-week baseline."""
    requests = read_requests(spark, data_dir, "sr_type", "ward_id")
    return demand.volume_spikes(requests)


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's recorded state at `AS_OF_TIME` alongside its current state."""
    return status_history.requests_as_of(
        replay_lifecycle(read_raw(spark, data_dir)), AS_OF_TIME
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions per service type, with the days spent in the previous status."""
    return status_history.status_transitions(
        replay_lifecycle(read_raw(spark, data_dir))
    )


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were closed and later reopened."""
    return status_history.reopened_requests(replay_lifecycle(read_raw(spark, data_dir)))


def nearby_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that follow one of the same type within 300 feet and three days, at a different address."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS, *POINT)
    return nearby.find_nearby_repeats(requests)


def fill_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing community area from the nearest request within 1,000 feet."""
    requests = read_requests(spark, data_dir, "community_area_id", *POINT)
    return places.fill_missing_area(requests)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous hotspots of pothole and graffiti requests on a quarter-mile grid."""
    requests = read_requests(spark, data_dir, "sr_type", *POINT)
    return places.find_hotspots(requests)


def address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address variant to its canonical address."""
    requests = read_requests(spark, data_dir, "street_address", *POINT)
    return addresses.resolve_addresses(requests)


def hidden_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional repeats found per service type after merging address variants."""
    return addresses.hidden_repeats(
        read_requests(spark, data_dir, *COMPLAINT_KEYS, *POINT)
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate to its root request and report broken or circular parent links."""
    requests = read_requests(spark, data_dir, "parent_sr_number")
    return incidents.find_duplicate_roots(requests)


def incident_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests into incidents using both parent links and the three-day rule."""
    requests = read_requests(spark, data_dir, "parent_sr_number", *COMPLAINT_KEYS)
    return incidents.assign_incidents(requests)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail completion times per area and town-wide."""
    requests = read_requests(spark, data_dir, "community_area_id", "status")
    return sketches.approximate_quantiles(requests)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per service type, yearly and overall, from stored sketches."""
    requests = read_requests(spark, data_dir, *COMPLAINT_KEYS)
    stored_sketches = overwrite_table(
        sketches.address_sketches(requests), create_scratch_dir(spark, "sketches")
    )
    return sketches.address_reach(stored_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the type and address pairs that account for at least 1% of all delivered records."""
    return sketches.heavy_hitters(stage(read_raw(spark, data_dir), COMPLAINT_KEYS))
