-- uses: stream_latest_calls
SELECT * EXCLUDE (polled_at) FROM stream_latest_calls
UNION ALL
SELECT * FROM daily_calls
ANTI JOIN stream_latest_calls USING (file_date, journey_ref, stop_ref)
WHERE file_date IN (SELECT file_date FROM stream_latest_calls)
QUALIFY row_number() OVER (
    PARTITION BY file_date, journey_ref, stop_ref
    ORDER BY line_ref DESC, dest_ref DESC, dest_name DESC, longtrain DESC, dep_status DESC,
        arr_status DESC, exp_dep_time DESC, exp_arr_time DESC, aim_dep_time DESC, aim_arr_time DESC
) = 1
