-- uses: calls_by_service_date running_trips
WITH journeys AS (
    SELECT service_date, line_ref, journey_ref, bool_and(cancelled) AS off
    FROM calls_by_service_date GROUP BY ALL
), counts AS (
    SELECT service_date, line_ref,
        (
            SELECT count(*) FROM running_trips t
            WHERE t.service_date = days.service_date AND starts_with(route_id, 'NET:')
                AND 'NET:Line::' || route_id[5:] || ':' = days.line_ref
        ) AS planned,
        count(*) FILTER (NOT off) AS observed, count(*) FILTER (off) AS cancelled_journeys
    FROM (
        SELECT DISTINCT line_ref,
            unnest((SELECT list(DISTINCT service_date) FROM journeys)) AS service_date
        FROM journeys
    ) days LEFT JOIN journeys USING (service_date, line_ref)
    GROUP BY service_date, line_ref
)
SELECT *, observed / nullif(planned, 0) AS delivered_share FROM counts
