-- uses: flatten_estimated_calls
WITH newest AS (
    SELECT line_ref, epoch_us(aim_dep_time) // 1800000000 AS half_hour,
        trunc((epoch_us(exp_dep_time) - epoch_us(aim_dep_time)) / 1e6)::BIGINT AS delay_s
    FROM flatten_estimated_calls
    WHERE is_past AND journey_ref IS NOT NULL AND stop_ref IS NOT NULL AND delay_s IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_ref, journey_ref, stop_ref, aim_dep_time
        ORDER BY polled_at DESC, response_id DESC, journey_no, call_no
    ) = 1
)
SELECT line_ref, to_timestamp(begins * 1800) AS window_start, count(*) AS calls,
    count(*) FILTER (delay_s >= 300) AS late_calls,
    avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s
FROM (SELECT *, unnest([half_hour - 1, half_hour]) AS begins FROM newest)
GROUP BY ALL
