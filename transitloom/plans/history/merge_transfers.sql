-- uses: merge_stops merge_routes trip_id_map
WITH translated AS (
    SELECT slug, snapshot_at,
        (SELECT max(stop_id) FROM merge_stops s WHERE s.slug = t.slug
            AND original_stop_id = t.from_stop_id AND first_seen <= snapshot_at) AS from_stop_id,
        (SELECT max(stop_id) FROM merge_stops s WHERE s.slug = t.slug
            AND original_stop_id = t.to_stop_id AND first_seen <= snapshot_at) AS to_stop_id,
        CASE transfer_type
            WHEN 0 THEN 'recommended_transfer' WHEN 1 THEN 'timed_transfer'
            WHEN 2 THEN 'minimum_time' WHEN 3 THEN 'unfeasible_transfer'
            WHEN 4 THEN 'sequential_trips_in-seat_transfer'
            WHEN 5 THEN 'sequential_trips_alight_transfer'
        END AS transfer_type,
        (SELECT max(route_id) FROM merge_routes r WHERE r.slug = t.slug
            AND original_route_id = t.from_route_id AND first_seen <= snapshot_at) AS from_route_id,
        (SELECT max(route_id) FROM merge_routes r WHERE r.slug = t.slug
            AND original_route_id = t.to_route_id AND first_seen <= snapshot_at) AS to_route_id,
        (SELECT max(trip_id) FROM trip_id_map m WHERE m.slug = t.slug
            AND original_trip_id = t.from_trip_id
            AND m.snapshot_at = t.snapshot_at) AS from_trip_id,
        (SELECT max(trip_id) FROM trip_id_map m WHERE m.slug = t.slug
            AND original_trip_id = t.to_trip_id
            AND m.snapshot_at = t.snapshot_at) AS to_trip_id,
        min_transfer_time
    FROM gtfs_transfers t
)
SELECT * EXCLUDE (snapshot_at), min(snapshot_at) AS first_seen FROM translated GROUP BY ALL
