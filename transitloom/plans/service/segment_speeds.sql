-- uses: stop_time_features
WITH trips AS (
    FROM gtfs_trips
    QUALIFY row_number() OVER (PARTITION BY slug, snapshot_at, trip_id ORDER BY line_no) = 1
), stops AS (
    SELECT slug, snapshot_at, stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon
    FROM gtfs_stops
    QUALIFY row_number() OVER (PARTITION BY slug, snapshot_at, stop_id ORDER BY line_no) = 1
        AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
), segments AS (
    SELECT slug, snapshot_at, route_id, stop_id AS from_stop_id, to_stop_id,
        count(*) AS runs, median(between_stop_time::DOUBLE) AS median_run_s
    FROM (
        SELECT *, lead(stop_id) OVER (PARTITION BY slug, snapshot_at, trip_id ORDER BY call_no)
            AS to_stop_id
        FROM stop_time_features
    ) JOIN trips USING (slug, snapshot_at, trip_id)
    WHERE between_stop_time >= 0 AND stop_id || to_stop_id || route_id IS NOT NULL
    GROUP BY ALL
)
SELECT s.*,
    2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    )) AS distance_m,
    3.6 * distance_m / nullif(median_run_s, 0) AS speed_kmh
FROM segments s
LEFT JOIN stops a ON a.slug = s.slug AND a.snapshot_at = s.snapshot_at AND a.stop_id = from_stop_id
LEFT JOIN stops b ON b.slug = s.slug AND b.snapshot_at = s.snapshot_at AND b.stop_id = to_stop_id
