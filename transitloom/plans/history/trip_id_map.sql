-- uses: encoded_trips
SELECT slug, snapshot_at, line_no, original_trip_id, service_id,
    dense_rank() OVER (PARTITION BY slug ORDER BY first_at, first_line_no) - 1 AS trip_id
FROM (
    SELECT *, first(snapshot_at) OVER alike AS first_at, first(line_no) OVER alike AS first_line_no
    FROM encoded_trips
    WINDOW alike AS (PARTITION BY slug, trip ORDER BY snapshot_at, line_no)
)
