-- uses: governing_snapshots running_trips
WITH days AS (
    SELECT slug, unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE
        AS service_date
    FROM governing_snapshots GROUP BY slug
), marked AS (
    SELECT *, count(busy) OVER (PARTITION BY slug ORDER BY service_date) AS busy_so_far
    FROM days
    LEFT JOIN (SELECT DISTINCT slug, service_date, true AS busy FROM running_trips)
        USING (slug, service_date)
    LEFT JOIN governing_snapshots USING (slug, service_date)
)
SELECT slug, min(service_date) AS gap_start, max(service_date) AS gap_end, count(*) AS days,
    count(*) - count(snapshot_at) AS uncovered_days
FROM marked
WHERE busy IS NULL
GROUP BY slug, busy_so_far
