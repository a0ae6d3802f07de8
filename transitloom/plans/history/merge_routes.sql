-- uses: merge_agencies
WITH modes (code, label) AS (
    -- Transport modes by route_type: the basic GTFS codes, then the extended ones.
    VALUES (0, 'tram'), (1, 'metro'), (2, 'rail'), (3, 'bus'), (4, 'ferry'), (5, 'cable_tram'),
        (6, 'aerial_lift'), (7, 'funicular'), (11, 'trolleybus'), (12, 'monorail'),
        (100, 'railway_service'), (101, 'hsr'), (102, 'long_distance_rail'),
        (103, 'inter_regional_rail'), (105, 'sleeper_rail'), (106, 'regional_rail'),
        (107, 'tourist_railway'), (108, 'rail_shuttle'), (109, 'suburban_railway'),
        (200, 'coach_service'), (201, 'international_coach'), (202, 'national_coach'),
        (203, 'shuttle_coach'), (204, 'regional_coach'), (400, 'urban_railway_service'),
        (401, 'metro_service'), (402, 'underground'), (403, 'urban_railway'),
        (405, 'monorail_service'), (700, 'bus_service'), (701, 'regional_bus'),
        (702, 'express_bus'), (703, 'stopping_bus'), (704, 'local_bus'), (705, 'night_bus'),
        (706, 'post_bus'), (712, 'school_bus'), (715, 'demand_and_response_bus'),
        (800, 'trolleybus_service'), (900, 'tram_service'), (901, 'city_tram'),
        (902, 'local_tram'), (903, 'regional_tram'), (904, 'sightseeing_tram'),
        (905, 'shuttle_tram'), (1000, 'water_transport_service'), (1100, 'air_service'),
        (1200, 'ferry_service'), (1300, 'aerial_lift_service'), (1301, 'telecabin'),
        (1400, 'funicular_service'), (1500, 'taxi_service'), (1501, 'communal_service'),
        (1700, 'miscellaneous_service'), (1702, 'horse-drawn_carriage')
), described AS (
    SELECT slug, snapshot_at, line_no, struct_pack(
        original_route_id := route_id,
        route_type := label,
        original_agency_id := r.agency_id,
        route_short_name, route_long_name, route_color, route_text_color, route_sort_order,
        network_id,
        agency_id := (
            SELECT max(a.agency_id) FROM merge_agencies a
            WHERE a.slug = r.slug AND a.original_agency_id = r.agency_id
                AND a.first_seen <= r.snapshot_at
        )
    ) AS route
    FROM gtfs_routes r LEFT JOIN modes ON code = route_type
), firsts AS (
    FROM described
    QUALIFY row_number() OVER (PARTITION BY slug, route ORDER BY snapshot_at, line_no) = 1
)
SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, line_no) - 1 AS route_id,
    route.*, snapshot_at AS first_seen
FROM firsts
