-- uses: line_paths line_graph
WITH shares AS (
    SELECT file_date, line_ref, path,
        1 / count(*) OVER (PARTITION BY file_date, line_ref, src, dst) AS share
    FROM line_paths WHERE is_shortest
)
SELECT file_date, line_ref, src, dst, sum(share / (n * (n - 1))) AS betweenness
FROM (SELECT *, unnest(path[:-2]) AS src, unnest(path[2:]) AS dst FROM shares)
JOIN (SELECT file_date, line_ref, count(DISTINCT src) AS n FROM line_graph GROUP BY ALL)
    USING (file_date, line_ref)
GROUP BY ALL
