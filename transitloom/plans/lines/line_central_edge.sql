-- uses: line_edge_betweenness line_paths
WITH tied AS (
    SELECT *, count(DISTINCT src) OVER graph AS stations FROM line_edge_betweenness
    WINDOW graph AS (PARTITION BY file_date, line_ref)
    QUALIFY betweenness >= max(betweenness) OVER graph - 1e-9
), central AS (
    FROM tied QUALIFY row_number() OVER (PARTITION BY file_date, line_ref ORDER BY src, dst) = 1
)
SELECT c.*, count(DISTINCT [p.src, p.dst]) AS forward_pairs
FROM central c JOIN line_paths p USING (file_date, line_ref)
WHERE is_shortest AND list_position(path, c.dst) = list_position(path, c.src) + 1
GROUP BY ALL
