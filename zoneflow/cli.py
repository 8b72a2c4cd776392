"""Command line: run a job over a folder of input tables and save its result.

    python -m zoneflow list
    python -m zoneflow run zone_activity --tables /data/raw --out /data/results/zone_activity
    python -m zoneflow run zone_activity --tables /data/raw --store /data/store --out /data/results/zone_activity
    python -m zoneflow ingest --tables /data/raw --store /data/store [--month 2023-03 ...]
    python -m zoneflow ingest --files /data/deliveries --store /data/store

With ``--store``, a job reads its trips from the trip store and everything else from
the tables. ``ingest`` fills the store from the raw tables or from a folder of
monthly delivery files.

Each job is saved the way its users consume it: the zone activity as a
Parquet table, flows and pooled activity as one CSV file, the service
matrices as one sorted CSV folder per year, linked rows and centroids as one
CSV file with a header; every other job as a Parquet table.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zoneflow.plans import (activity, demand_levels, districts, fleet, flows, geo, graph, gravity, ingest, linkage, maps, prices,
                            quality, rhythm, trends, unknown_ends, yearly)
from zoneflow.sources.deliveries import run_ingest_files
from zoneflow.sources.sinks import write_parquet, write_single_csv
from zoneflow.sources.tables import read_trip_store
from zoneflow.streaming import jobs as streaming


def _csv(header: bool) -> Callable[[DataFrame, str], None]:
    return lambda df, path: write_single_csv(df, path, header=header)


# Job name -> (job of (spark, tables folder), writer of its result).
JOBS: dict[str, tuple[Callable, Callable[[DataFrame, str], None]]] = {
    "zone_activity": (activity.zone_activity, activity.save_zone_activity),
    "zone_activity_keep_partial": (activity.zone_activity_keep_partial, write_parquet),
    "zone_activity_all_services": (activity.zone_activity_all_services, _csv(False)),
    "zone_activity_with_unknown": (activity.zone_activity_with_unknown, _csv(True)),
    "zone_activity_monthly": (activity.zone_activity_monthly, write_parquet),
    "zone_net_flow": (activity.zone_net_flow, write_parquet),
    "pickup_service_matrix": (activity.pickup_service_matrix, activity.save_service_matrix),
    "dropoff_service_matrix": (activity.dropoff_service_matrix, activity.save_service_matrix),
    "pickup_service_matrix_full": (activity.pickup_service_matrix_full, write_parquet),
    "service_share_by_zone": (activity.service_share_by_zone, write_parquet),
    "flows_to_airports": (flows.flows_to_airports, _csv(False)),
    "flows_from_airports": (flows.flows_from_airports, _csv(False)),
    "morning_commute_flows": (flows.morning_commute_flows, _csv(False)),
    "commute_flows_by_service": (flows.commute_flows_by_service, write_parquet),
    "commute_flows_weekday": (flows.commute_flows_weekday, _csv(False)),
    "borough_commute_matrix": (flows.borough_commute_matrix, write_parquet),
    "commute_top_destinations": (flows.commute_top_destinations, write_parquet),
    "od_pair_counts": (flows.od_pair_counts, write_parquet),
    "airport_flows_by_hour": (flows.airport_flows_by_hour, write_parquet),
    "airport_flows_total": (flows.airport_flows_total, write_parquet),
    "borough_flow_matrix": (flows.borough_flow_matrix, write_parquet),
    "top_od_pairs": (flows.top_od_pairs, write_parquet),
    "service_trend": (trends.service_trend, write_parquet),
    "yearly_service_totals": (trends.yearly_service_totals, write_parquet),
    "borough_service_trend": (trends.borough_service_trend, write_parquet),
    "borough_activity_rollup": (trends.borough_activity_rollup, write_parquet),
    "hourly_pickup_profile": (trends.hourly_pickup_profile, write_parquet),
    "monthly_trip_volume": (trends.monthly_trip_volume, write_parquet),
    "unknown_zone_share": (trends.unknown_zone_share, write_parquet),
    "zone_activity_yoy_change": (trends.zone_activity_yoy_change, write_parquet),
    "top_pickup_zones": (trends.top_pickup_zones, write_parquet),
    "approx_distinct_od_pairs": (trends.approx_distinct_od_pairs, write_parquet),
    "approx_trip_duration_quantiles": (trends.approx_trip_duration_quantiles, write_parquet),
    "zone_demand_forecast": (trends.zone_demand_forecast, write_parquet),
    "zone_trip_duration_by_hour": (trends.zone_trip_duration_by_hour, write_parquet),
    "trip_file_inventory": (quality.trip_file_inventory, write_parquet),
    "trip_quality_by_file": (quality.trip_quality_by_file, write_parquet),
    "late_trip_records": (quality.late_trip_records, quality.save_late_trip_records),
    "duplicate_zone_names": (quality.duplicate_zone_names, write_parquet),
    "clean_district_indicators": (linkage.clean_district_indicators, write_parquet),
    "zone_district_name_scores": (linkage.zone_district_name_scores, write_parquet),
    "zone_district_crosswalk": (linkage.zone_district_crosswalk, write_parquet),
    "weighted_fuzzy_zone_match": (linkage.weighted_fuzzy_zone_match, write_parquet),
    "link_district_indicators": (linkage.link_district_indicators, linkage.save_linked),
    "match_score_summary": (linkage.match_score_summary, write_parquet),
    "indicator_trip_correlation": (linkage.indicator_trip_correlation, write_parquet),
    "indicator_trip_correlation_by_type": (linkage.indicator_trip_correlation_by_type, write_parquet),
    "trips_per_capita": (linkage.trips_per_capita, write_parquet),
    "population_trip_regression": (linkage.population_trip_regression, write_parquet),
    "indicator_summary_stats": (linkage.indicator_summary_stats, write_parquet),
    "zone_polygon_vertices": (geo.zone_polygon_vertices, write_parquet),
    "reproject_zone_vertices": (geo.reproject_zone_vertices, write_parquet),
    "zone_centroids": (geo.zone_centroids, geo.save_centroids),
    "zone_centroids_by_location": (geo.zone_centroids_by_location, write_parquet),
    "zone_polygon_areas": (geo.zone_polygon_areas, write_parquet),
    "zone_pickup_density": (geo.zone_pickup_density, write_parquet),
    "zone_neighbors_by_distance": (geo.zone_neighbors_by_distance, write_parquet),
    "zone_flow_pagerank": (graph.zone_flow_pagerank, write_parquet),
    "zone_flow_communities": (graph.zone_flow_communities, write_parquet),
    "zone_flow_communities_modularity": (graph.zone_flow_communities_modularity, write_parquet),
    "demand_forecast_backtest": (trends.demand_forecast_backtest, write_parquet),
    "district_mobility_profile": (districts.district_mobility_profile, write_parquet),
    "zone_map": (maps.zone_map, maps.write_geojson),
    "yearly_results_from_store": (yearly.yearly_results_from_store, write_parquet),
    "trip_gravity_model": (gravity.trip_gravity_model, write_parquet),
    "zone_daily_rhythm_groups": (rhythm.zone_daily_rhythm_groups, write_parquet),
    "forhire_taxi_price_comparison": (prices.forhire_taxi_price_comparison, write_parquet),
    "vehicles_in_use": (fleet.vehicles_in_use, write_parquet),
    "estimate_unknown_trip_ends": (unknown_ends.estimate_unknown_trip_ends, write_parquet),
    "lasting_demand_changes": (demand_levels.lasting_demand_changes, write_parquet),
    "ingest_trip_files": (ingest.ingest_trip_files, write_parquet),
    "merge_redelivered_months": (ingest.merge_redelivered_months, write_parquet),
    "dedup_trip_store": (ingest.dedup_trip_store, write_parquet),
    "stream_ingest_trip_files": (streaming.stream_ingest_trip_files, write_parquet),
    "stream_zone_activity": (streaming.stream_zone_activity, write_parquet),
    "stream_hourly_zone_pickups": (streaming.stream_hourly_zone_pickups, write_parquet),
    "stream_hourly_pickups_watermarked": (streaming.stream_hourly_pickups_watermarked, write_parquet),
    "stream_airport_flows": (streaming.stream_airport_flows, write_parquet),
    "stream_late_trip_quarantine": (streaming.stream_late_trip_quarantine, write_parquet),
}


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zoneflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument("--store", help="trip store to read the trips from")
    run.add_argument("--out", required=True, help="where to write the result")
    ing = sub.add_parser("ingest", help="write the conformed trip store")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of the raw tables")
    source.add_argument("--files", help="folder of monthly delivery files")
    ing.add_argument("--store", required=True)
    ing.add_argument("--month", action="append", type=_month, help="YYYY-MM to rewrite; repeatable")
    args = parser.parse_args(argv)
    if args.command == "run" and args.store and "trips" not in inspect.signature(JOBS[args.job][0]).parameters:
        parser.error(f"{args.job} doesn't read from a trip store")
    if args.command == "ingest" and args.files and args.month:
        parser.error("--month goes with --tables")

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    from zoneflow.session import get_session

    spark = get_session(master=args.master)
    if args.command == "run":
        job, write = JOBS[args.job]
        stored = {"trips": read_trip_store(spark, args.store)} if args.store else {}
        write(job(spark, args.tables, **stored), args.out)
    elif args.files:
        for row in run_ingest_files(spark, args.files, args.store).toLocalIterator():
            print(f"rejected {row.path}: {row.reason}")
    else:
        rejected = ingest.run_ingest(spark, args.tables, args.store, months=args.month)
        for row in rejected.toLocalIterator():
            print(f"rejected {row.table} {row.source_file} ({row.rows} rows)")
    return 0
