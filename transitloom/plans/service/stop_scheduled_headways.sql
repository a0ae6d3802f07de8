-- uses: running_trips stop_time_features
WITH onward AS (
    FROM stop_time_features
    QUALIFY call_no < max(call_no) OVER (PARTITION BY slug, snapshot_at, trip_id)
), departures AS (
    SELECT slug, stop_id, service_date, departure_s - lag(departure_s) OVER (
        PARTITION BY slug, stop_id, service_date ORDER BY departure_s
    ) AS gap_s
    FROM running_trips JOIN onward USING (slug, snapshot_at, trip_id)
    WHERE stop_id IS NOT NULL AND departure_s IS NOT NULL
        AND pickup_type IS DISTINCT FROM 'forbidden'
)
SELECT slug, stop_id, isodow(service_date)::INT AS weekday,
    count(DISTINCT service_date) AS days_served, count(*) AS departures,
    avg(gap_s) AS mean_gap_s, max(gap_s) AS max_gap_s
FROM departures
GROUP BY ALL
