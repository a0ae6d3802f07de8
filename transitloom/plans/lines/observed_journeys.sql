-- uses: observed_calls
SELECT file_date, line_ref, journey_ref, stations, exp_arr_times, exp_dep_times,
    [s FOR s IN list_sort(list_distinct(stations)) IF visits[s] > 1] AS looped_stations,
    duration_s, duration_s > 1500 AS is_long
FROM (
    SELECT file_date, line_ref, journey_ref, histogram(station) AS visits,
        list(station ORDER BY call_no) AS stations,
        list(exp_arr_time ORDER BY call_no) AS exp_arr_times,
        list(exp_dep_time ORDER BY call_no) AS exp_dep_times,
        (epoch_us(max(exp_dep_time)) - epoch_us(min(exp_dep_time))) // 1000000 AS duration_s
    FROM observed_calls
    GROUP BY ALL
)
