"""Registry of the jobs that can be run by name, grouped by purpose.

Each job takes a SparkSession and an input directory, and returns a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from curbflow.models import (
    card_payment,
    demand,
    destinations,
    stands,
    tariff,
    trip_time,
    unusual_rides,
)
from curbflow.plans import (
    areas,
    avro,
    daily_loads,
    dashboards,
    dispatch,
    drift,
    earnings,
    estimates,
    feeds,
    lateness,
    networks,
    partitions,
    quality,
    release,
    repairs,
    rides,
    routes,
    sharing,
    taxis,
    territories,
    unified,
)
from curbflow.streaming import (
    activity,
    aggregates,
    avro_bridge,
    csv_flow,
    enrichment,
    first_copies,
    in_order,
    intake,
    live_sql,
    offsets,
    overcharging,
    payments,
    rest_breaks,
    sliding,
    traffic,
    watermarked,
)

Job = Callable[..., DataFrame]

# These jobs read a directory of CSV or JSON-lines files; all others read a directory of tables.
TEXT_FILE_JOBS: list[Job] = [
    feeds.load_csv_rides,
    csv_flow.publish_csv_as_json,
    csv_flow.run_csv_flow,
    enrichment.enrich_json_line_files,
]

GROUPS: dict[str, list[Job]] = {
    "Enrichment": [
        enrichment.enrich_rides_stream,
        enrichment.stamp_rides_stream,
        rides.enrich_rides_backfill,
        first_copies.consume_enriched_stream,
        rides.locate_ride_ends,
        rides.extract_city_rides,
        rides.format_ride_text,
        rides.sql_over_rides,
        live_sql.sql_over_ride_stream,
        enrichment.publish_sql_stream,
    ],
    "Text files": TEXT_FILE_JOBS,
    "Intake": [
        intake.echo_raw_stream,
        intake.select_all_rides_stream,
        intake.decode_compact_rides,
        intake.filter_envelopes_with_value,
        first_copies.rides_from_line_stream,
        feeds.decode_avro_rides,
        avro.decode_text_avro_rides,
        avro_bridge.bridge_avro_to_json_stream,
        avro.publish_rides_as_avro,
        partitions.merge_topic_partitions,
        feeds.type_string_records,
        payments.match_compact_to_raw_stream,
    ],
    "Table upkeep": [
        intake.archive_rides_by_day,
        first_copies.dedup_rides_stream,
        daily_loads.merge_ride_corrections,
        daily_loads.refresh_daily_taxi_totals,
        unified.unify_ride_feeds,
        taxis.taxi_driver_history,
    ],
    "Data quality": [
        quality.validate_rides,
        quality.find_faulty_meters,
        quality.message_schema_drift,
        quality.profile_string_records,
        drift.daily_value_drift,
        lateness.out_of_order_rides,
        lateness.ingest_lag_by_hour,
        lateness.allowed_delay_tradeoff,
        feeds.reconcile_csv_with_topic,
        offsets.audit_offsets_stream,
        repairs.repair_missing_pickups,
        repairs.repair_meter_slips,
        repairs.salvage_drifted_rides,
    ],
    "Live reports and alerts": [
        aggregates.count_by_medallion_stream,
        in_order.count_by_medallion_changelog,
        aggregates.avg_total_per_area_hour,
        aggregates.tumbling_message_counts,
        in_order.closed_dropoff_windows,
        watermarked.watermarked_dropoff_windows,
        aggregates.taxi_last_position_stream,
        sliding.popular_areas_stream,
        sliding.frequent_routes_stream,
        sliding.profitable_areas_stream,
        sliding.demand_surge_alerts_stream,
        activity.driver_shifts_stream,
        activity.silent_taxi_alerts_stream,
        rest_breaks.driver_rest_alerts_stream,
        overcharging.overcharge_alerts_stream,
        traffic.traffic_slowdowns_stream,
    ],
    "Areas and routes": [
        areas.grid_heat_map,
        areas.top_areas_per_hour,
        areas.area_net_flow,
        areas.space_time_hot_spots,
        routes.route_flow_matrix,
        routes.route_fare_outliers,
        routes.speed_by_hour_of_week,
        networks.area_flow_rank,
        networks.hot_spot_regions,
        networks.travel_times_from_hub,
        networks.flow_districts,
    ],
    "Fleet": [
        taxis.taxi_idle_gaps,
        taxis.overlapping_rides,
        taxis.rides_in_progress,
        taxis.taxi_daily_utilisation,
        territories.taxi_territories,
        earnings.wait_for_next_fare,
        earnings.rank_driver_takings,
        networks.driver_taxi_pools,
        sharing.shareable_rides,
        dispatch.nearest_vacant_taxi,
        dispatch.chain_rides_into_fleet,
    ],
    "Dashboards and estimates": [
        dashboards.enriched_hourly_rollup,
        dashboards.revenue_dashboard_cube,
        dashboards.dashboard_ride_sample,
        release.release_trip_counts,
        estimates.approx_taxis_per_area,
        estimates.approx_total_quantiles,
        estimates.approx_heavy_routes,
        estimates.approx_rolling_drivers,
    ],
    "Models": [
        tariff.fit_fare_tariff,
        trip_time.predict_trip_time,
        card_payment.predict_card_payment,
        destinations.predict_dropoff_area,
        demand.forecast_area_demand,
        stands.place_taxi_stands,
        unusual_rides.score_unusual_rides,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}
