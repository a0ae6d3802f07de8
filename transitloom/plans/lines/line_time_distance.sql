-- uses: journey_points line_layout classify_journeys
SELECT journey_points.*, position_s, direction, branch
FROM journey_points
JOIN classify_journeys USING (file_date, line_ref, journey_ref)
LEFT JOIN line_layout USING (file_date, line_ref, station)
