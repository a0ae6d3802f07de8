-- Each trip's calls as lists, in history stop ids.
-- uses: stop_time_features merge_stops
SELECT slug, snapshot_at, trip_id,
    first(arrival_s ORDER BY call_no) AS start_time,
    list(version ORDER BY call_no) AS stop_ids,
    list(pickup_type ORDER BY call_no) AS pickup_types,
    list(drop_off_type ORDER BY call_no) AS drop_off_types,
    list(stopping_time ORDER BY call_no) AS stopping_times,
    list(between_stop_time ORDER BY call_no) AS between_stop_times
FROM (
    SELECT *, (
        SELECT max(s.stop_id) FROM merge_stops s
        WHERE s.slug = c.slug AND s.original_stop_id = c.stop_id AND s.first_seen <= c.snapshot_at
    ) AS version
    FROM stop_time_features c
)
GROUP BY ALL
