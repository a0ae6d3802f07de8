-- uses: journey_points observed_calls line_layout endpoint_branches
WITH directed AS (
    SELECT file_date, line_ref, journey_ref,
        arg_min(station, point_no) AS first_station, arg_max(station, point_no) AS last_station,
        last(position_s ORDER BY point_no) - first(position_s ORDER BY point_no) AS advance,
        CASE WHEN advance > 1e-6 THEN 'forward' WHEN advance < -1e-6 THEN 'backward' END AS side
    FROM journey_points LEFT JOIN line_layout USING (file_date, line_ref, station)
    GROUP BY file_date, line_ref, journey_ref
), final_calls AS (
    SELECT file_date, line_ref, journey_ref, arg_max(station, call_no) AS station
    FROM observed_calls GROUP BY file_date, line_ref, journey_ref
)
SELECT file_date, line_ref, journey_ref, first_station, last_station, side AS direction,
    coalesce(endpoint, CASE side
        WHEN 'forward' THEN 'Unknown fwd' WHEN 'backward' THEN 'Unknown bwd'
    END) AS branch
FROM directed
JOIN final_calls USING (file_date, line_ref, journey_ref)
LEFT JOIN endpoint_branches USING (file_date, line_ref, side, station)
