WITH listed AS (
    SELECT slug, snapshot_at, stop_id AS id, stop_name, stop_lat, stop_lon,
        CASE coalesce(location_type, 0)
            WHEN 0 THEN 'stop' WHEN 1 THEN 'station' WHEN 2 THEN 'entrance/exit'
            WHEN 3 THEN 'generic_node' WHEN 4 THEN 'boarding_area'
        END AS kind,
        parent_station AS parent, min(line_no) AS line_no
    FROM gtfs_stops
    GROUP BY ALL
), changed AS (
    SELECT *, 1 AS batch FROM listed
    QUALIFY snapshot_at = min(snapshot_at) OVER (
        PARTITION BY slug, id, stop_name, stop_lat, stop_lon, kind, parent
    )
), with_children AS (
    FROM changed
    UNION ALL
    SELECT l.*, 2 FROM listed l
    SEMI JOIN changed p ON p.slug = l.slug AND p.snapshot_at = l.snapshot_at AND p.id = l.parent
    ANTI JOIN changed s ON s.slug = l.slug AND s.snapshot_at = l.snapshot_at AND s.id = l.id
    WHERE l.id IS NOT NULL
), appended AS (
    FROM with_children
    UNION ALL
    SELECT l.*, 3 FROM listed l
    SEMI JOIN with_children p
        ON p.slug = l.slug AND p.snapshot_at = l.snapshot_at AND p.id = l.parent
    ANTI JOIN with_children s ON s.slug = l.slug AND s.snapshot_at = l.snapshot_at AND s.id = l.id
    WHERE l.id IS NOT NULL
), versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, batch, line_no) - 1 AS stop_id
    FROM appended
)
SELECT slug, stop_id, id AS original_stop_id, stop_name, stop_lat, stop_lon,
    kind AS location_type, parent AS original_parent_station_id,
    (
        SELECT p.stop_id FROM versions p WHERE p.slug = v.slug AND p.id = v.parent
        ORDER BY greatest(p.snapshot_at, v.snapshot_at), p.stop_id DESC LIMIT 1
    ) AS parent_station_id,
    snapshot_at AS first_seen
FROM versions v
