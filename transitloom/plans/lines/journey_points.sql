-- Each journey's arrivals and departures, without those earlier than one before them.
-- uses: observed_calls
FROM (
    SELECT file_date, line_ref, journey_ref, unnest([2 * call_no, 2 * call_no + 1]) AS point_no,
        station, unnest([exp_arr_time, exp_dep_time]) AS point_time
    FROM observed_calls
)
QUALIFY point_time
    >= max(point_time) OVER (PARTITION BY file_date, line_ref, journey_ref ORDER BY point_no)
