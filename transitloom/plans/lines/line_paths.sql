-- Every path without a repeated station, marking those with the fewest edges between their ends.
-- uses: line_graph
WITH RECURSIVE paths (file_date, line_ref, path, travel_s) AS (
    SELECT file_date, line_ref, [src, dst], greatest(time_s, 0) FROM line_graph
    UNION ALL
    SELECT file_date, line_ref, list_append(path, dst), travel_s + greatest(time_s, 0)
    FROM paths JOIN line_graph USING (file_date, line_ref)
    WHERE src = path[-1] AND NOT list_contains(path, dst)
)
SELECT *, path[1] AS src, path[-1] AS dst,
    len(path) = min(len(path)) OVER (PARTITION BY file_date, line_ref, src, dst) AS is_shortest
FROM paths
