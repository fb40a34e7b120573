SELECT route_id, route_id AS route_key, * EXCLUDE (route_id),
       CASE WHEN distance_km < 300 THEN 'Fácil' WHEN distance_km < 700 THEN 'Medio'
            WHEN distance_km >= 700 THEN 'Difícil' END AS difficulty_level,
       CASE WHEN origin_city = destination_city THEN 'Urbana'
            WHEN distance_km IS NULL OR coalesce(estimated_duration_hours, 0) <= 0 THEN NULL
            WHEN distance_km < 65 * estimated_duration_hours THEN 'Rural'
            ELSE 'Interurbana' END AS route_type
FROM routes
