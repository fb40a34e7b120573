-- The usable rows of the enclosing statement's positions, with distance and estimate.
WITH measured AS (
    SELECT *, coalesce(current_speed_kmh, 60) AS speed,
           111 * sqrt((current_location.lat - destination.lat) ** 2
                      + (current_location.lon - destination.lon) ** 2) AS km,
           if(speed > 0 AND NOT isnan(speed), round_even(km / speed * 3600, 0), NULL) AS seconds
    FROM positions
    WHERE vehicle_id <> 0 AND isfinite(current_location.lat) AND isfinite(current_location.lon)
      AND isfinite(destination.lat) AND isfinite(destination.lon)
)
SELECT *, round_even(km, 2) AS distance_remaining_km,
       CASE WHEN epoch(event_time) + seconds < epoch(TIMESTAMP '10000-01-01')
            THEN event_time + to_microseconds(seconds::BIGINT * 1000000) END AS eta,
       CASE WHEN eta IS NOT NULL THEN round_even(60 * km / speed, 0)::BIGINT END AS estimated_minutes
FROM measured
