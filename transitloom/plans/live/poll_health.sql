-- uses: readable_responses
SELECT endpoint, to_timestamp(epoch_us(polled_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS responses,
    count(*) FILTER (http_status >= 400) AS failed,
    count(*) FILTER (http_status < 400 AND document IS NULL) AS unreadable,
    count(*) FILTER (response_id > first_copy) AS repeated,
    count(*) FILTER (newest_before > polled_at + INTERVAL 10 MINUTE) AS landed_late
FROM (
    SELECT *,
        min(response_id) OVER (
            PARTITION BY endpoint, polled_at, line_code, stop_ref, http_status, body
        ) AS first_copy,
        max(polled_at) OVER (PARTITION BY endpoint ORDER BY response_id) AS newest_before
    FROM readable_responses
)
GROUP BY ALL
