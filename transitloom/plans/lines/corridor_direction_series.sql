-- uses: observed_calls corridor_path
WITH steps AS (
    SELECT *, path_index - lag(path_index) OVER (
        PARTITION BY file_date, line_ref, journey_ref ORDER BY call_no
    ) AS step
    FROM observed_calls JOIN corridor_path USING (file_date, line_ref, station)
), directed AS (
    SELECT *, CASE sign(max(step) OVER (PARTITION BY file_date, line_ref, journey_ref))
        WHEN 1 THEN 'forward' WHEN -1 THEN 'backward'
    END AS direction
    FROM steps
)
SELECT file_date, line_ref, journey_ref, unnest([2 * call_no, 2 * call_no + 1]) AS point_no,
    station, path_index, direction, unnest([exp_arr_time, exp_dep_time]) AS point_time
FROM directed
