-- uses: line_shortest_paths
SELECT file_date, line_ref, generate_subscripts(path, 1)::INT - 1 AS path_index,
    unnest(path) AS station, src AS from_station, dst AS to_station
FROM (
    FROM line_shortest_paths
    QUALIFY row_number() OVER (PARTITION BY file_date, line_ref ORDER BY hops DESC, src, dst) = 1
)
