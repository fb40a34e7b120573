WITH claims AS (
    SELECT delivery_id, trip_id, (total_weight_kg * 100)::HUGEINT AS load,
           (greatest(package_weight_kg, 0) * 100)::HUGEINT AS claim
    FROM deliveries JOIN trips USING (trip_id)
    WHERE total_weight_kg > 0
),
shares AS (
    SELECT *, if(sum(claim) OVER trip = 0, 1, claim) AS part,
           if(sum(claim) OVER trip = 0, count(*) OVER trip, sum(claim) OVER trip) AS whole
    FROM claims
    WINDOW trip AS (PARTITION BY trip_id)
)
SELECT delivery_id, trip_id, part / whole AS share,
       greatest(0.5, round_even(95 * load * part / (100 * whole), 0)::BIGINT * 0.01)::DECIMAL(10, 2) AS allocated_kg
FROM shares
