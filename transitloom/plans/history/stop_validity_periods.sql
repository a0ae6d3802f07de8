WITH listed AS (
    SELECT slug, stop_id, snapshot_at,
        struct_pack(stop_name, stop_lat, stop_lon, location_type, parent_station) AS content,
        (
            SELECT min(later.snapshot_at) FROM gtfs_stops later
            WHERE later.slug = s.slug AND later.snapshot_at > s.snapshot_at
        ) AS next_at
    FROM gtfs_stops s
    WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug, snapshot_at, stop_id ORDER BY line_no) = 1
), marked AS (
    SELECT *, (lag(content) OVER listings IS DISTINCT FROM content)
        OR (lag(next_at) OVER listings <> snapshot_at) AS begins
    FROM listed
    WINDOW listings AS (PARTITION BY slug, stop_id ORDER BY snapshot_at)
), runs AS (
    SELECT slug, stop_id, snapshot_at, next_at, content.*,
        count(*) FILTER (begins) OVER (PARTITION BY slug, stop_id ORDER BY snapshot_at) AS run
    FROM marked
)
SELECT slug, stop_id, min(snapshot_at) AS valid_from,
    if(count(next_at) = count(*), max(next_at), NULL) AS valid_to,
    stop_name, stop_lat, stop_lon, location_type, parent_station, count(*) AS snapshots
FROM runs
GROUP BY slug, stop_id, run, stop_name, stop_lat, stop_lon, location_type, parent_station
