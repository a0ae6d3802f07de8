-- uses: readable_responses readable_instants
WITH journeys AS (
    SELECT response_id, polled_at, unnest(listed) AS journey,
        generate_subscripts(listed, 1) - 1 AS journey_no
    FROM (
        SELECT *, json_extract(document, '$.Siri.ServiceDelivery.EstimatedTimetableDelivery[0]'
            '.EstimatedJourneyVersionFrame[0].EstimatedVehicleJourney[*]') AS listed
        FROM readable_responses WHERE endpoint = 'estimated-timetable'
    )
), calls AS (
    SELECT *, unnest(listed) AS made, generate_subscripts(listed, 1) - 1 AS call_no
    FROM (
        SELECT response_id, polled_at, journey_no,
            journey ->> '$.LineRef.value' AS line_ref,
            journey ->> '$.DatedVehicleJourneyRef.value' AS journey_ref,
            journey ->> '$.DestinationRef.value' AS dest_ref,
            journey ->> '$.DestinationName[0].value' AS dest_name,
            (journey ->> '$.VehicleFeatureRef[0]') = 'longTrain' AS longtrain,
            json_extract(journey, '$.EstimatedCalls.EstimatedCall[*]') AS listed
        FROM journeys
    )
    WHERE line_ref IN (SELECT unnest(perimeter_lines) FROM stop_points)
)
SELECT response_id, journey_no::INT AS journey_no, call_no::INT AS call_no, polled_at, line_ref,
    journey_ref, dest_ref, dest_name, made ->> '$.StopPointRef.value' AS stop_ref, longtrain,
    made ->> 'DepartureStatus' AS dep_status, made ->> 'ArrivalStatus' AS arr_status,
    exp_dep.instant AS exp_dep_time, exp_arr.instant AS exp_arr_time,
    aim_dep.instant AS aim_dep_time, aim_arr.instant AS aim_arr_time,
    (exp_dep.instant > polled_at OR exp_arr.instant > polled_at) IS NOT TRUE AS is_past
FROM calls
LEFT JOIN readable_instants exp_dep ON exp_dep.text = (made ->> 'ExpectedDepartureTime')
LEFT JOIN readable_instants exp_arr ON exp_arr.text = (made ->> 'ExpectedArrivalTime')
LEFT JOIN readable_instants aim_dep ON aim_dep.text = (made ->> 'AimedDepartureTime')
LEFT JOIN readable_instants aim_arr ON aim_arr.text = (made ->> 'AimedArrivalTime')
WHERE coalesce(json_type(made), 'NULL') IN ('OBJECT', 'NULL')
