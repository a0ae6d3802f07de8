-- The distinct steps from one station to the next in each dataset's latest trips.
-- uses: stop_time_features
SELECT DISTINCT slug, coalesce(parent_station, stop_id) AS node,
    lead(coalesce(parent_station, stop_id)) OVER (PARTITION BY slug, trip_id ORDER BY call_no)
        AS next_node
FROM stop_time_features
SEMI JOIN (SELECT slug, max(snapshot_at) AS snapshot_at FROM gtfs_stop_times GROUP BY slug)
    USING (slug, snapshot_at)
LEFT JOIN (
    FROM gtfs_stops
    QUALIFY row_number() OVER (PARTITION BY slug, snapshot_at, stop_id ORDER BY line_no) = 1
) USING (slug, snapshot_at, stop_id)
WHERE stop_id IS NOT NULL
