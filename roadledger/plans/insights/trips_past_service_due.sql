SELECT trip_id, vehicle_id, departure_datetime::DATE AS departure_date, maintenance_id, next_maintenance_date,
       (departure_date - next_maintenance_date)::INT AS days_overdue
FROM trips JOIN maintenance USING (vehicle_id)
WHERE maintenance_date <= departure_date
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY maintenance_date DESC, maintenance_id DESC) = 1
    AND days_overdue > 0
