WITH stops AS (
    SELECT slug, stop_id, stop_name, radians(stop_lat) AS lat, radians(stop_lon) AS lon
    FROM gtfs_stops
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY slug)
        AND row_number() OVER (PARTITION BY slug, snapshot_at, stop_id ORDER BY line_no) = 1
        AND stop_id IS NOT NULL AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
        AND (stop_lat <> 0 OR stop_lon <> 0)
)
SELECT a.slug AS slug_a, a.stop_id AS stop_id_a, b.slug AS slug_b, b.stop_id AS stop_id_b,
    2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    )) AS distance_m,
    coalesce(lower(a.stop_name) = lower(b.stop_name), false) AS same_name
FROM stops a JOIN stops b ON b.lat BETWEEN a.lat - 0.00002 AND a.lat + 0.00002
WHERE a.slug < b.slug AND distance_m <= 100
