-- uses: line_edges
WITH links AS (
    SELECT DISTINCT file_date AS seen_on, line_ref,
        least(src, dst) AS station_a, greatest(src, dst) AS station_b
    FROM line_edges
), days AS (
    SELECT *, lag(file_date) OVER (PARTITION BY line_ref ORDER BY file_date) AS previous_date
    FROM (SELECT DISTINCT file_date, line_ref FROM line_edges)
)
SELECT file_date, line_ref, station_a, station_b, previous_date,
    if(max(seen_on) = file_date, 'added', 'removed') AS change_type
FROM days JOIN links USING (line_ref)
WHERE previous_date IS NOT NULL AND seen_on IN (file_date, previous_date)
GROUP BY file_date, line_ref, station_a, station_b, previous_date
HAVING count(*) = 1
