-- uses: governing_snapshots service_days
SELECT slug, service_date, trip_id, snapshot_at, route_id, service_id, direction_id
FROM governing_snapshots
JOIN service_days USING (slug, snapshot_at, service_date)
JOIN (
    FROM gtfs_trips WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug, snapshot_at, trip_id ORDER BY line_no) = 1
) USING (slug, snapshot_at, service_id)
