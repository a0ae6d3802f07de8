-- uses: encoded_trips
SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY snapshot_at, line_no) - 1 AS trip_id,
    trip.*, snapshot_at AS first_seen
FROM (
    FROM encoded_trips
    QUALIFY row_number() OVER (PARTITION BY slug, trip ORDER BY snapshot_at, line_no) = 1
)
