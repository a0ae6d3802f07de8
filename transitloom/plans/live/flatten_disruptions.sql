-- uses: readable_responses
WITH reported AS (
    SELECT response_id, line_code, polled_at, unnest(listed) AS d,
        generate_subscripts(listed, 1) - 1 AS disruption_no
    FROM (
        SELECT *, json_extract(document, '$.disruptions[*]') AS listed
        FROM readable_responses WHERE endpoint = 'line-reports'
    )
), periods AS (
    -- Clocks change in the hour from 2:00, which keeps the offset of the hour before.
    SELECT response_id, disruption_no, polled_at, place, [
        if(hour(clock) = 2,
            timezone('Europe/Paris', clock - INTERVAL 1 HOUR) + INTERVAL 1 HOUR,
            timezone('Europe/Paris', clock))
        FOR clock IN [
            try_strptime(period ->> 'begin', '%Y%m%dT%H%M%S'),
            try_strptime(period ->> 'end', '%Y%m%dT%H%M%S')
        ]
    ] AS bounds
    FROM (
        SELECT *, unnest(listed) AS period, generate_subscripts(listed, 1) AS place
        FROM (SELECT *, json_extract(d, '$.application_periods[*]') AS listed FROM reported)
    )
), described AS (
    SELECT *, coalesce(json_extract_string(d, '$.tags[*]'), []) AS tags,
        json_extract(d, '$.messages[*]') AS messages,
        [
            from_json(
                coalesce(o ->> 'impacted_section', o ->> 'impacted_rail_section'),
                '{"from": {"id": "TEXT", "name": "TEXT"}, "to": {"id": "TEXT", "name": "TEXT"}}')
            FOR o IN json_extract(d, '$.impacted_objects[*]')
            IF (o ->> '$.pt_object.id') = 'line:NET:' || line_code
        ] AS sections
    FROM reported
)
SELECT response_id, disruption_no::INT AS disruption_no, d ->> 'disruption_id' AS id,
    line_code AS line, start_time, polled_at AS end_time,
    d ->> 'cause' AS cause, d ->> 'category' AS category,
    from_json(d ->> 'severity',
        '{"name": "TEXT", "effect": "TEXT", "color": "TEXT", "priority": "BIGINT"}') AS severity,
    tags,
    [m ->> 'text' FOR m IN messages IF (m ->> '$.channel.name') = 'titre'][1] AS title,
    [m ->> 'text' FOR m IN messages IF (m ->> '$.channel.name') = 'moteur'][1] AS message,
    [
        {from_stop: s['from'], to_stop: s['to']}
        FOR s IN sections IF s['from'] IS NOT NULL AND s['to'] IS NOT NULL
    ] AS from_to
FROM described
LEFT JOIN (
    SELECT response_id, disruption_no, arg_min(bounds[1], place) AS start_time
    FROM periods WHERE polled_at BETWEEN bounds[1] AND bounds[2] GROUP BY ALL
) USING (response_id, disruption_no)
WHERE (d ->> 'status') = 'active' AND NOT list_contains(tags, 'Ascenseur')
    AND (d ->> 'category') IS DISTINCT FROM 'Communication'
