SELECT delivery_id, d.trip_id, package_weight_kg,
       CASE WHEN t.trip_id IS NULL THEN 'unknown_trip'
            WHEN departure_datetime IS NULL OR arrival_datetime IS NULL THEN 'missing_time'
            WHEN arrival_datetime < departure_datetime THEN 'negative_duration'
            WHEN package_weight_kg IS NULL THEN 'missing_weight'
            WHEN package_weight_kg <= 0 OR package_weight_kg >= 10000 THEN 'weight_out_of_range'
       END AS reason
FROM deliveries d LEFT JOIN trips t ON t.trip_id = d.trip_id
WHERE reason IS NOT NULL
