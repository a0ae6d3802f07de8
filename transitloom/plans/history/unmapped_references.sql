WITH used (slug, snapshot_at, line_no, link, target, id) AS (
    SELECT slug, snapshot_at, line_no, 'routes.agency_id', 'agency', agency_id FROM gtfs_routes
    UNION ALL
    SELECT slug, snapshot_at, line_no, 'trips.route_id', 'routes', route_id FROM gtfs_trips
    UNION ALL
    SELECT slug, snapshot_at, line_no, 'stop_times.stop_id', 'stops', stop_id FROM gtfs_stop_times
    UNION ALL
    SELECT slug, snapshot_at, line_no, unnest(['transfers.from_stop_id', 'transfers.to_stop_id']),
        'stops', unnest([from_stop_id, to_stop_id])
    FROM gtfs_transfers
), listed (slug, snapshot_at, target, id) AS (
    SELECT slug, snapshot_at, 'agency', coalesce(agency_id, 'default') FROM gtfs_agency
    UNION ALL SELECT slug, snapshot_at, 'routes', route_id FROM gtfs_routes
    UNION ALL SELECT slug, snapshot_at, 'stops', stop_id FROM gtfs_stops
), missing AS (
    SELECT slug, snapshot_at, link, target, id, count(*) AS occurrences, min(line_no) AS line_no
    FROM used ANTI JOIN listed USING (slug, snapshot_at, target, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT slug, snapshot_at, link, id AS missing_id, occurrences, line_no AS first_line_no,
    EXISTS (
        FROM listed l
        WHERE l.slug = m.slug AND l.target = m.target AND l.id = m.id
            AND l.snapshot_at < m.snapshot_at
    ) AS seen_earlier
FROM missing m
