-- uses: flatten_estimated_calls
WITH calls AS (
    SELECT line_ref, journey_ref, polled_at, stop_ref,
        coalesce(exp_dep_time, exp_arr_time) AS moment,
        is_past AND stop_ref IS NOT NULL AND moment IS NOT NULL AS reached,
        polled_at > INTERVAL 60 MINUTE
            + lag(polled_at) OVER (PARTITION BY line_ref, journey_ref ORDER BY polled_at) AS begins
    FROM flatten_estimated_calls
    WHERE journey_ref IS NOT NULL
)
SELECT line_ref, journey_ref, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
    count(DISTINCT polled_at) AS polls, count(DISTINCT stop_ref) FILTER (reached) AS stops_reached,
    last(stop_ref ORDER BY moment, stop_ref) FILTER (reached) AS last_stop_ref,
    max(moment) FILTER (reached) AS last_time
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY line_ref, journey_ref ORDER BY polled_at)
        AS session_no
    FROM calls
)
GROUP BY line_ref, journey_ref, session_no
