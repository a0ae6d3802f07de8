-- uses: running_trips stop_time_features
SELECT slug, service_date, route_id, count(*) AS trips, sum(calls)::BIGINT AS calls,
    min(begins) AS first_s, max(ends) AS last_s,
    coalesce(sum(ends - begins), 0)::BIGINT AS vehicle_seconds
FROM (
    SELECT slug, service_date, route_id, trip_id, count(call_no) AS calls,
        least(min(arrival_s), min(departure_s)) AS begins,
        greatest(max(arrival_s), max(departure_s)) AS ends
    FROM running_trips LEFT JOIN stop_time_features USING (slug, snapshot_at, trip_id)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
