SELECT delivery_id, trip_id, stops AS deliveries_in_trip,
       (round_even(minutes * 100 / 60, 0)::BIGINT * 0.01)::DECIMAL(12, 2) AS trip_duration_hours,
       (round_even(stops * 10000 / nullif(trip_duration_hours * 100, 0), 0)::BIGINT * 0.01)::DECIMAL(14, 2)
           AS deliveries_per_hour,
       fuel AS fuel_consumed_liters, cost AS cost_per_delivery, revenue AS revenue_per_delivery,
       (revenue - cost)::DECIMAL(12, 2) AS margin
FROM {{valid_deliveries}}
