"""Mappings between GTFS numeric codes and their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

# Transport modes by route_type: the basic GTFS codes, then the extended ones.
ROUTE_TYPES = {
    0: "tram",
    1: "metro",
    2: "rail",
    3: "bus",
    4: "ferry",
    5: "cable_tram",
    6: "aerial_lift",
    7: "funicular",
    11: "trolleybus",
    12: "monorail",
    100: "railway_service",
    101: "hsr",
    102: "long_distance_rail",
    103: "inter_regional_rail",
    105: "sleeper_rail",
    106: "regional_rail",
    107: "tourist_railway",
    108: "rail_shuttle",
    109: "suburban_railway",
    200: "coach_service",
    201: "international_coach",
    202: "national_coach",
    203: "shuttle_coach",
    204: "regional_coach",
    400: "urban_railway_service",
    401: "metro_service",
    402: "underground",
    403: "urban_railway",
    405: "monorail_service",
    700: "bus_service",
    701: "regional_bus",
    702: "express_bus",
    703: "stopping_bus",
    704: "local_bus",
    705: "night_bus",
    706: "post_bus",
    712: "school_bus",
    715: "demand_and_response_bus",
    800: "trolleybus_service",
    900: "tram_service",
    901: "city_tram",
    902: "local_tram",
    903: "regional_tram",
    904: "sightseeing_tram",
    905: "shuttle_tram",
    1000: "water_transport_service",
    1100: "air_service",
    1200: "ferry_service",
    1300: "aerial_lift_service",
    1301: "telecabin",
    1400: "funicular_service",
    1500: "taxi_service",
    1501: "communal_service",
    1700: "miscellaneous_service",
    1702: "horse-drawn_carriage",
}

# Labels for location_type.
LOCATION_TYPES = {
    0: "stop",
    1: "station",
    2: "entrance/exit",
    3: "generic_node",
    4: "boarding_area",
}

# Labels for pickup_type and drop_off_type.
BOARDING_RULES = {0: "allowed", 1: "forbidden", 2: "must_phone", 3: "must_coordinate"}

# Labels for bikes_allowed.
BIKE_RULES = {0: "unknown", 1: "yes", 2: "no"}

# Labels for transfer_type.
TRANSFER_TYPES = {
    0: "recommended_transfer",
    1: "timed_transfer",
    2: "minimum_time",
    3: "unfeasible_transfer",
    4: "sequential_trips_in-seat_transfer",
    5: "sequential_trips_alight_transfer",
}

# Sentinel for values that must stay unlabeled, since a null would get the column's default label.
UNKNOWN_CODE = -1


def label(
    code: Column | str, labels: dict[int, str], if_null: int | None = None
) -> Column:
    """Map a code to its label, or null if unmapped. Null codes default to `if_null`."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return try_element_at(label_map, coalesce(code, lit(if_null)))


def label_to_code(text: Column | str, labels: dict[int, str]) -> Column:
    """Map a label to its code, or null if unmapped."""
    return try_element_at(
        map_from_arrays(lit([*labels.values()]), lit([*labels])), text
    )
