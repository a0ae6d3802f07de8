-- Every published trip with the attributes that identify its history trip.
-- uses: trip_lists merge_sequences merge_timings merge_routes
SELECT slug, snapshot_at, line_no, trip_id AS original_trip_id, service_id, struct_pack(
    route_id := (
        SELECT max(r.route_id) FROM merge_routes r
        WHERE r.slug = t.slug AND r.original_route_id = t.route_id AND r.first_seen <= t.snapshot_at
    ),
    start_time, timing_id, sequence_id, trip_headsign, trip_short_name,
    opposite_direction := direction_id <> 0,
    bikes_allowed := CASE coalesce(bikes_allowed, 0)
        WHEN 0 THEN 'unknown' WHEN 1 THEN 'yes' WHEN 2 THEN 'no'
    END
) AS trip
FROM gtfs_trips t
LEFT JOIN (
    SELECT slug, snapshot_at, trip_id, start_time, timing_id, sequence_id
    FROM trip_lists
    JOIN merge_sequences USING (slug, stop_ids, pickup_types, drop_off_types)
    JOIN merge_timings USING (slug, sequence_id, stopping_times, between_stop_times)
) USING (slug, snapshot_at, trip_id)
