-- uses: central_paths line_graph
WITH reaches AS (
    SELECT DISTINCT file_date, line_ref, side, unnest(path) AS station, path[-1] AS endpoint
    FROM central_paths
), endpoints AS (
    SELECT file_date, line_ref, src AS endpoint FROM line_graph GROUP BY ALL HAVING count(*) = 1
)
SELECT * FROM reaches SEMI JOIN endpoints USING (file_date, line_ref, endpoint)
QUALIFY count(*) OVER (PARTITION BY file_date, line_ref, side, station) = 1
