-- uses: calls_by_service_date
SELECT service_date, line_ref, stop_ref, count(*) AS calls, avg(gap_s) AS mean_gap_s,
    max(gap_s) AS max_gap_s, sum(gap_s * gap_s) / nullif(2 * sum(gap_s), 0) AS expected_wait_s
FROM (
    SELECT *, (epoch_us(call_time) - epoch_us(lag(call_time) OVER (
        PARTITION BY service_date, line_ref, stop_ref ORDER BY call_time
    ))) // 1000000 AS gap_s
    FROM calls_by_service_date WHERE NOT cancelled
)
GROUP BY ALL
HAVING count(*) >= 2
