-- uses: service_windows service_days
WITH days AS (
    SELECT slug, snapshot_at,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS service_date
    FROM service_windows
)
SELECT slug, service_date, snapshot_at, count(service_id) AS active_services
FROM days d LEFT JOIN service_days USING (slug, snapshot_at, service_date)
WHERE NOT EXISTS (
    FROM service_windows later
    WHERE later.slug = d.slug AND later.snapshot_at > d.snapshot_at
        AND later.first_day <= later.last_day AND later.first_day <= d.service_date
)
GROUP BY ALL
