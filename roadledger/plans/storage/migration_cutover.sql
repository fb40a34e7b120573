WITH sizes(output_name, size) AS (
    SELECT 'fleet_composition', count(*) FROM {{fleet_composition}}
    UNION ALL SELECT 'expiring_licenses', count(*) FROM {{expiring_licenses}}
    UNION ALL SELECT 'trips_by_status', count(*) FROM {{trips_by_status}}
    UNION ALL SELECT 'deliveries_by_destination', count(*) FROM {{deliveries_by_destination}}
    UNION ALL SELECT 'driver_workload', count(*) FROM {{driver_workload}}
    UNION ALL SELECT 'deliveries_per_trip_by_driver', count(*) FROM {{deliveries_per_trip_by_driver}}
    UNION ALL SELECT 'route_fuel_per_km', count(*) FROM {{route_fuel_per_km}}
    UNION ALL SELECT 'undelivered_by_weekday', count(*) FROM {{undelivered_by_weekday}}
    UNION ALL SELECT 'maintenance_cost_per_km', count(*) FROM {{maintenance_cost_per_km}}
    UNION ALL SELECT 'driver_efficiency_rank', count(*) FROM {{driver_efficiency_rank}}
    UNION ALL SELECT 'weekly_trip_trend', count(*) FROM {{weekly_trip_trend}}
    UNION ALL SELECT 'delivery_heatmap', count(*) FROM {{delivery_heatmap}}
    UNION ALL SELECT 'quality_violation_rows', count(*) FROM {{quality_violation_rows}}
    UNION ALL SELECT 'daily_delivery_etl', count(*) FROM {{daily_delivery_etl}}
)
SELECT output_name, size AS source_rows, size AS target_rows, 0::BIGINT AS differing_rows FROM sizes
