-- The enclosing statement's positions with their outcome and, by trying every waypoint, their deviation.
SELECT p.*, coalesce(len(waypoints), 0) > 0 AS is_mapped,
       CASE WHEN coalesce(vehicle_id, 0) = 0 OR coalesce(p.route_id, 0) = 0
                 OR coalesce(current_location.lat, current_location.lon) IS NULL THEN 'invalid'
            WHEN w.route_id IS NULL THEN 'not_found'
            WHEN is_mapped AND NOT list_bool_and([coalesce(isfinite(q.lat) AND isfinite(q.lon), false)
                                                  FOR q IN list_append(waypoints, current_location)]) THEN 'error'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(
           list_min([111 * sqrt((q.lat - current_location.lat) ** 2 + (q.lon - current_location.lon) ** 2)
                     FOR q IN waypoints]),
           'infinity'::DOUBLE) END AS km
FROM positions p LEFT JOIN routes_waypoints w ON w.route_id = p.route_id
