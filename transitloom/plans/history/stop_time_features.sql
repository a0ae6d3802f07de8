WITH timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(clock, '\d{1,3}:\d{1,3}:\d{1,3}') THEN
            split_part(clock, ':', 1)::INT * 3600
            + split_part(clock, ':', 2)::INT * 60
            + split_part(clock, ':', 3)::INT
        END FOR clock IN [arrival_time, departure_time]
    ] AS seconds, ['allowed', 'forbidden', 'must_phone', 'must_coordinate'] AS rules
    FROM gtfs_stop_times
    WHERE trip_id IS NOT NULL
)
SELECT slug, snapshot_at, trip_id, (row_number() OVER trip - 1)::INT AS call_no, stop_id,
    seconds[1] AS arrival_s,
    seconds[2] AS departure_s,
    seconds[2] - seconds[1] AS stopping_time,
    lead(seconds[1]) OVER trip - seconds[2] AS between_stop_time,
    CASE WHEN pickup_type BETWEEN 0 AND 3 THEN rules[pickup_type + 1] END AS pickup_type,
    CASE WHEN drop_off_type BETWEEN 0 AND 3 THEN rules[drop_off_type + 1] END AS drop_off_type,
    timepoint <> 0 AS exact_times
FROM timed
WINDOW trip AS (PARTITION BY slug, snapshot_at, trip_id ORDER BY stop_sequence NULLS FIRST, line_no)
