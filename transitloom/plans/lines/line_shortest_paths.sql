-- uses: line_paths
SELECT file_date, line_ref, src, dst, min(len(path))::INT - 1 AS hops,
    count(*) FILTER (is_shortest) AS path_count, min(path) FILTER (is_shortest) AS path,
    min(travel_s) AS travel_s
FROM line_paths
GROUP BY file_date, line_ref, src, dst
