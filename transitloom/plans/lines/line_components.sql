-- uses: observed_calls line_graph line_shortest_paths
SELECT file_date, line_ref, src AS station, least(src, min(dst)) AS component,
    count(dst) + 1 AS component_size, count(*) FILTER (hops = 1) AS neighbours
FROM (
    SELECT file_date, line_ref, src FROM line_graph
    UNION SELECT file_date, line_ref, station FROM observed_calls
) LEFT JOIN line_shortest_paths USING (file_date, line_ref, src)
GROUP BY file_date, line_ref, src
