SELECT (timezone('Europe/Paris', call_time) - INTERVAL 4 HOUR)::DATE AS service_date,
    line_ref, journey_ref, stop_ref, call_time, coalesce(aim_dep_time, aim_arr_time) AS aim_time,
    trunc(coalesce(
        epoch_us(exp_dep_time) - epoch_us(aim_dep_time),
        epoch_us(exp_arr_time) - epoch_us(aim_arr_time)
    ) / 1e6)::BIGINT AS delay_s,
    ('cancelled' IN (dep_status, arr_status)) IS TRUE AS cancelled, longtrain
FROM (SELECT *, coalesce(exp_dep_time, exp_arr_time) AS call_time FROM daily_calls)
WHERE call_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, line_ref, journey_ref, stop_ref
    ORDER BY file_date DESC, call_time DESC, dest_ref DESC, dest_name DESC, longtrain DESC,
        dep_status DESC, arr_status DESC, exp_dep_time DESC, exp_arr_time DESC,
        aim_dep_time DESC, aim_arr_time DESC
) = 1
