-- uses: observed_calls station_runs
WITH once AS (
    FROM observed_calls
    QUALIFY count(*) OVER (PARTITION BY file_date, line_ref, journey_ref, station) = 1
), indirect AS (
    SELECT file_date, line_ref, a.station AS src, b.station AS dst
    FROM once a JOIN once b USING (file_date, line_ref, journey_ref)
    WHERE b.call_no >= a.call_no + 2
)
SELECT file_date, line_ref, src, dst, count(*) AS observations, median(run_s) AS time_s
FROM station_runs ANTI JOIN indirect USING (file_date, line_ref, src, dst)
GROUP BY ALL
