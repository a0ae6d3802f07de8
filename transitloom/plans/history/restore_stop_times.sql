-- uses: merge_trips merge_sequences merge_timings
WITH RECURSIVE trips AS (
    FROM merge_trips
    JOIN merge_sequences USING (slug, sequence_id)
    JOIN merge_timings USING (slug, sequence_id, timing_id)
), calls (slug, trip_id, place, arrival_s) AS (
    SELECT slug, trip_id, 1, start_time FROM trips
    UNION ALL
    SELECT slug, trip_id, place + 1, arrival_s + stopping_times[place] + between_stop_times[place]
    FROM calls JOIN trips USING (slug, trip_id)
    WHERE place < len(stop_ids)
)
SELECT slug, trip_id, place - 1 AS call_no, stop_ids[place] AS stop_id,
    pickup_types[place] AS pickup_type, drop_off_types[place] AS drop_off_type,
    arrival_s, arrival_s + stopping_times[place] AS departure_s,
    printf('%02d:%02d:%02d', arrival_s // 3600, arrival_s // 60 % 60, arrival_s % 60)
        AS arrival_time,
    printf('%02d:%02d:%02d', departure_s // 3600, departure_s // 60 % 60, departure_s % 60)
        AS departure_time
FROM calls JOIN trips USING (slug, trip_id)
