-- uses: readable_responses readable_instants
WITH visits AS (
    SELECT response_id, polled_at, stop_ref, arrname, unnest(listed) AS visit,
        generate_subscripts(listed, 1) - 1 AS visit_no
    FROM (
        SELECT *, json_extract(
            document, '$.Siri.ServiceDelivery.StopMonitoringDelivery[0].MonitoredStopVisit[*]'
        ) AS listed
        FROM readable_responses JOIN stop_points ON stop_ref = 'NET:StopPoint:Q:' || arrid || ':'
        WHERE endpoint = 'stop-monitoring'
            AND list_contains(perimeter_lines, 'NET:Line::' || line_code || ':')
    )
), calls AS (
    SELECT *, json_extract(visit, '$.MonitoredVehicleJourney') AS journey,
        json_extract(visit, '$.MonitoredVehicleJourney.MonitoredCall') AS made
    FROM visits
)
SELECT response_id, visit_no::INT AS visit_no, journey ->> '$.LineRef.value' AS line, stop_ref,
    arrname AS stop_name, journey ->> '$.OperatorRef.value' AS operator_ref,
    made ->> 'ArrivalStatus' AS arr_status, made ->> 'DepartureStatus' AS dep_status,
    aim_arr.instant AS aim_arr_time, aim_dep.instant AS aim_dep_time,
    exp_arr.instant AS exp_arr_time, exp_dep.instant AS exp_dep_time,
    (made ->> 'Order')::BIGINT AS call_order,
    journey ->> '$.DestinationRef.value' AS dest_ref,
    journey ->> '$.DestinationName[0].value' AS dest_name,
    (journey ->> '$.VehicleFeatureRef[0]') = 'longTrain' AS long_train
FROM calls
LEFT JOIN readable_instants exp_dep ON exp_dep.text = (made ->> 'ExpectedDepartureTime')
LEFT JOIN readable_instants exp_arr ON exp_arr.text = (made ->> 'ExpectedArrivalTime')
LEFT JOIN readable_instants aim_dep ON aim_dep.text = (made ->> 'AimedDepartureTime')
LEFT JOIN readable_instants aim_arr ON aim_arr.text = (made ->> 'AimedArrivalTime')
WHERE exp_dep.instant < polled_at
    OR ((made ->> 'ExpectedDepartureTime') IS NULL AND exp_arr.instant < polled_at)
