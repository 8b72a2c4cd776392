"""Constants of the trip data: services, raw column names and zone sets."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ServiceSpec:
    """Where one service's raw deliveries live and how their columns are named."""

    service: str
    table: str
    pickup_col: str
    dropoff_col: str
    pu_col: str
    do_col: str


# The four trip services, their raw table names and raw column names.
SERVICE_SPECS: dict[str, ServiceSpec] = {
    "fhv": ServiceSpec("fhv", "fhv_trips", "pickup_datetime", "dropOff_datetime",
                       "PUlocationID", "DOlocationID"),
    "fhvhv": ServiceSpec("fhvhv", "fhvhv_trips", "pickup_datetime", "dropoff_datetime",
                         "PULocationID", "DOLocationID"),
    "green": ServiceSpec("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                         "PULocationID", "DOLocationID"),
    "yellow": ServiceSpec("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                          "PULocationID", "DOLocationID"),
}

SERVICES: tuple[str, ...] = ("fhv", "fhvhv", "green", "yellow")

# Airport zones of the zone lookup.
AIRPORT_ZONES: tuple[int, ...] = (1, 132, 138)

# Residential zones whose morning trips form the commute flows.
RESIDENTIAL_ZONES: tuple[int, ...] = (
    6, 9, 15, 16, 23, 53, 64, 73, 81, 92, 99, 118, 171, 172, 175, 192, 214, 252, 253, 254, 259,
)

# Zone ids that exist in the lookup but stand for no place: unknown, outside the service area.
UNKNOWN_ZONES: tuple[int, ...] = (264, 265)

# Zone id that the pooled activity reports use for a missing zone.
MISSING_ZONE = -1

# The for-hire series pools both for-hire services; the yellow series is the street-hail taxi.
SERIES_BY_SERVICE: dict[str, str] = {"fhv": "fhv+fhvhv", "fhvhv": "fhv+fhvhv", "yellow": "yellow"}

# Default year ranges of the reports.
RECENT_YEARS: tuple[int, int] = (2019, 2024)
ALL_SERVICES_YEARS: tuple[int, int] = (2011, 2024)

# Morning commute window, as seconds after midnight, both ends included:
# 06:00:00 up to the end of the 09:00 minute.
MORNING_START_S = 6 * 3600
MORNING_END_S = 9 * 3600 + 60  # exclusive

# Indicator that carries the district population.
POPULATION_INDICATOR = "Total Population"

# Conformed trip columns, which most jobs read.
CONFORMED_COLUMNS: tuple[str, ...] = (
    "service", "year", "month", "pu_id", "do_id", "pickup_ts", "source_file",
)

# Further delivered columns and the type they have in the trip store, whatever a file's own type.
DELIVERED_COLUMNS: dict[str, str] = {
    "hvfhs_license_num": "string", "dispatching_base_num": "string", "originating_base_num": "string",
    "Affiliated_base_number": "string", "request_datetime": "timestamp_ntz", "on_scene_datetime": "timestamp_ntz",
    "trip_miles": "double", "trip_time": "bigint", "base_passenger_fare": "double", "tips": "double",
    "driver_pay": "double", "shared_request_flag": "string", "wav_request_flag": "string", "SR_Flag": "double",
    "VendorID": "int", "passenger_count": "double", "trip_distance": "double", "RatecodeID": "double",
    "store_and_fwd_flag": "string", "payment_type": "double", "trip_type": "double", "fare_amount": "double",
    "tip_amount": "double", "total_amount": "double", "congestion_surcharge": "double", "ehail_fee": "double",
}
