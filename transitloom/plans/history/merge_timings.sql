-- uses: trip_lists merge_sequences
SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, trip_id) - 1 AS timing_id,
    sequence_id, stopping_times, between_stop_times, snapshot_at AS first_seen
FROM (
    FROM trip_lists JOIN merge_sequences USING (slug, stop_ids, pickup_types, drop_off_types)
    QUALIFY row_number() OVER (
        PARTITION BY slug, sequence_id, stopping_times, between_stop_times
        ORDER BY snapshot_at, trip_id
    ) = 1
)
