-- uses: calls_by_service_date running_trips stop_time_features
WITH departures AS (
    SELECT service_date, slug, trip_id, 'NET:Line::' || route_id[5:] || ':' AS line_ref,
        'NET:StopPoint:Q:' || stop_id[5:] || ':' AS stop_ref,
        epoch_us(timezone('Europe/Paris', service_date + INTERVAL 12 HOUR))
            + (departure_s::BIGINT - 43200) * 1000000 AS scheduled
    FROM running_trips JOIN stop_time_features USING (slug, snapshot_at, trip_id)
    WHERE starts_with(route_id, 'NET:') AND starts_with(stop_id, 'NET:')
), best AS (
    SELECT service_date, line_ref, journey_ref, slug, trip_id, count(DISTINCT stop_ref) AS agreeing
    FROM calls_by_service_date JOIN departures USING (service_date, line_ref, stop_ref)
    WHERE abs(scheduled - epoch_us(coalesce(aim_time, call_time))) <= 60000000
    GROUP BY service_date, line_ref, journey_ref, slug, trip_id
    QUALIFY row_number() OVER (
        PARTITION BY service_date, line_ref, journey_ref ORDER BY agreeing DESC, slug, trip_id
    ) = 1
)
SELECT service_date, line_ref, journey_ref, count(*) AS calls, slug, trip_id,
    coalesce(agreeing, 0) AS agreeing_calls
FROM calls_by_service_date LEFT JOIN best USING (service_date, line_ref, journey_ref)
GROUP BY ALL
