-- uses: trip_lists
SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, trip_id) - 1 AS sequence_id,
    stop_ids, pickup_types, drop_off_types, snapshot_at AS first_seen
FROM (
    FROM trip_lists
    QUALIFY row_number() OVER (
        PARTITION BY slug, stop_ids, pickup_types, drop_off_types ORDER BY snapshot_at, trip_id
    ) = 1
)
