WITH records (slug, snapshot_at, line_no, entity, id, content) AS (
    SELECT slug, snapshot_at, line_no, 'stop', stop_id,
        json_array(stop_name, stop_lat + 0.0, stop_lon + 0.0, location_type, parent_station)
    FROM gtfs_stops
    UNION ALL
    SELECT slug, snapshot_at, line_no, 'route', route_id,
        json_array(route_type, agency_id, route_short_name, route_long_name, route_color,
            route_text_color, route_sort_order, network_id)
    FROM gtfs_routes
    UNION ALL
    SELECT slug, snapshot_at, line_no, 'trip', trip_id, json_array(
        route_id, service_id, trip_headsign, trip_short_name, direction_id, bikes_allowed)
    FROM gtfs_trips
), snapshots AS (
    SELECT *, lag(snapshot_at) OVER (PARTITION BY slug, entity ORDER BY snapshot_at) AS previous_at
    FROM (SELECT DISTINCT slug, snapshot_at, entity FROM records)
), listed AS (
    SELECT slug, snapshot_at AS listed_at, entity, id, arg_min(content::TEXT, line_no) AS content
    FROM records GROUP BY ALL
), compared AS (
    SELECT slug, snapshot_at, entity, previous_at, id,
        max(content) FILTER (listed_at = snapshot_at) AS later,
        max(content) FILTER (listed_at = previous_at) AS earlier
    FROM snapshots JOIN listed USING (slug, entity)
    WHERE listed_at IN (snapshot_at, previous_at)
    GROUP BY ALL
)
SELECT slug, snapshot_at, entity, previous_at,
    count(id) FILTER (earlier IS NULL) AS added, count(id) FILTER (later IS NULL) AS removed,
    count(id) FILTER (earlier <> later) AS changed, count(id) FILTER (earlier = later) AS unchanged
FROM compared
GROUP BY ALL
