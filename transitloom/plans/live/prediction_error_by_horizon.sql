-- uses: flatten_estimated_calls
WITH reports AS (
    SELECT *, coalesce(exp_dep_time, exp_arr_time) AS moment
    FROM flatten_estimated_calls
    WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_ref, journey_ref, stop_ref, polled_at
        ORDER BY response_id DESC, journey_no, call_no
    ) = 1
), errors AS (
    SELECT line_ref,
        (epoch_us(f.moment) - epoch_us(f.polled_at)) / 60e6 AS minutes_ahead,
        trunc((epoch_us(f.moment) - epoch_us(o.moment)) / 1e6)::BIGINT AS error_s
    FROM reports f JOIN reports o USING (line_ref, journey_ref, stop_ref)
    WHERE NOT f.is_past AND o.is_past
        AND o.polled_at > f.polled_at AND o.polled_at <= f.polled_at + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY line_ref, journey_ref, stop_ref, f.polled_at ORDER BY o.polled_at
    ) = 1
)
SELECT line_ref, floor(minutes_ahead / 10)::BIGINT * 10 AS horizon_min, count(*) AS forecasts,
    avg(error_s) AS mean_error_s, avg(abs(error_s)) AS mean_abs_error_s,
    max(abs(error_s)) AS max_abs_error_s
FROM errors
GROUP BY ALL
