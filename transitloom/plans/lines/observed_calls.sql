WITH filled AS (
    SELECT file_date, line_ref, journey_ref, stop_ref, lower(arrname) AS station,
        coalesce(exp_arr_time, exp_dep_time) AS exp_arr_time,
        coalesce(exp_dep_time, exp_arr_time) AS exp_dep_time,
        coalesce(aim_arr_time, aim_dep_time) AS aim_arr_time,
        coalesce(aim_dep_time, aim_arr_time) AS aim_dep_time
    FROM daily_calls JOIN stop_points ON stop_ref = 'NET:StopPoint:Q:' || arrid || ':'
    WHERE arrname IS NOT NULL
), timed AS (
    SELECT *, exp_arr_time + to_seconds(
        floor(trunc((epoch_us(exp_dep_time) - epoch_us(exp_arr_time)) / 1e6) / 2)
    ) AS mean_time
    FROM filled
)
SELECT file_date, line_ref, journey_ref,
    row_number() OVER (
        PARTITION BY file_date, line_ref, journey_ref
        ORDER BY aim_arr_time NULLS FIRST, aim_dep_time NULLS FIRST, mean_time, stop_ref,
            exp_arr_time, exp_dep_time
    )::INT - 1 AS call_no,
    stop_ref, station, mean_time, exp_arr_time, exp_dep_time, aim_arr_time, aim_dep_time
FROM timed
WHERE timezone('Europe/Paris', mean_time)::DATE = file_date
    AND timezone('Europe/Paris', mean_time)::TIME > TIME '04:00:00'
