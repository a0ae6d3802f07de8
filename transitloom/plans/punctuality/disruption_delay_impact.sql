-- uses: flatten_disruptions calls_by_service_date
WITH episodes AS (
    SELECT id, line, 'NET:Line::' || line || ':' AS line_ref, start_time, max(end_time) AS end_time
    FROM flatten_disruptions
    WHERE id IS NOT NULL AND line IS NOT NULL AND start_time IS NOT NULL
    GROUP BY id, line, start_time
), baselines AS (
    SELECT c.line_ref, avg(delay_s) AS baseline_delay_s
    FROM calls_by_service_date c
    ANTI JOIN episodes e ON e.line_ref = c.line_ref AND call_time BETWEEN start_time AND end_time
    WHERE NOT cancelled
    GROUP BY ALL
)
SELECT id, line, start_time, end_time, count(call_time) AS calls,
    count(*) FILTER (cancelled) AS cancelled_calls,
    avg(delay_s) FILTER (NOT cancelled) AS mean_delay_s, baseline_delay_s
FROM episodes e
LEFT JOIN baselines USING (line_ref)
LEFT JOIN calls_by_service_date c
    ON c.line_ref = e.line_ref AND call_time BETWEEN start_time AND end_time
GROUP BY ALL
