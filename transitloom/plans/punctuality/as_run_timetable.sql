-- uses: calls_by_service_date running_trips stop_time_features match_journeys_to_trips
WITH planned AS (
    SELECT service_date, slug, trip_id, call_no, stop_id,
        'NET:Line::' || route_id[5:] || ':' AS line_ref,
        CASE WHEN starts_with(stop_id, 'NET:') THEN 'NET:StopPoint:Q:' || stop_id[5:] || ':' END
            AS stop_ref,
        timezone('Europe/Paris', service_date + INTERVAL 12 HOUR)
            + to_seconds(departure_s::BIGINT - 43200) AS scheduled_time
    FROM running_trips JOIN stop_time_features USING (slug, snapshot_at, trip_id)
    WHERE starts_with(route_id, 'NET:')
        AND line_ref IN (SELECT line_ref FROM calls_by_service_date)
        AND service_date IN (SELECT service_date FROM calls_by_service_date)
), journeys AS (
    SELECT service_date, slug, trip_id,
        first(journey_ref ORDER BY agreeing_calls DESC, journey_ref) AS journey_ref
    FROM match_journeys_to_trips GROUP BY ALL
), paired AS (
    SELECT *,
        CASE WHEN row_number() OVER (
            PARTITION BY service_date, slug, trip_id, stop_id
            ORDER BY abs(epoch_us(call_time) - epoch_us(scheduled_time)) NULLS LAST, call_no
        ) = 1 THEN call_time END AS observed_time
    FROM planned
    LEFT JOIN journeys USING (service_date, slug, trip_id)
    LEFT JOIN calls_by_service_date USING (service_date, line_ref, journey_ref, stop_ref)
)
SELECT service_date, slug, trip_id, call_no, line_ref, stop_id, scheduled_time, journey_ref,
    observed_time,
    CASE WHEN journey_ref IS NULL THEN 'trip_unseen' WHEN observed_time IS NULL THEN 'call_unseen'
        WHEN cancelled THEN 'cancelled' ELSE 'served' END AS status,
    CASE WHEN status = 'served'
        THEN (epoch_us(observed_time) - epoch_us(scheduled_time)) // 1000000 END AS delay_s
FROM paired
