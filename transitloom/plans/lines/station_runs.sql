-- Every run of a journey from one station to the next that is new to it.
-- uses: observed_calls
SELECT file_date, line_ref, station AS src, lead(station) OVER journey AS dst,
    (epoch_us(lead(exp_arr_time) OVER journey) - epoch_us(exp_dep_time)) / 1e6 AS run_s
FROM (
    FROM observed_calls
    QUALIFY call_no = min(call_no) OVER (PARTITION BY file_date, line_ref, journey_ref, station)
)
WINDOW journey AS (PARTITION BY file_date, line_ref, journey_ref ORDER BY call_no)
QUALIFY dst IS NOT NULL
