-- uses: flatten_estimated_calls flatten_disruptions
SELECT id AS disruption_id, line_ref, journey_ref,
    min(polled_at) AS first_poll, max(polled_at) AS last_poll
FROM flatten_estimated_calls JOIN flatten_disruptions ON line_ref = 'NET:Line::' || line || ':'
WHERE is_past AND journey_ref IS NOT NULL AND id IS NOT NULL AND start_time IS NOT NULL
    AND polled_at >= end_time AND polled_at < end_time + INTERVAL 4 HOUR
GROUP BY ALL
