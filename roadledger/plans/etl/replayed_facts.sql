-- Each stored fact with the first of the enclosing statement's runs that saw it, and that run's median.
SELECT *, median(minutes::DOUBLE) OVER (PARTITION BY run_time) AS run_median
FROM {{valid_deliveries}} JOIN runs ON arrival_datetime < run_time
QUALIFY run_time = min(run_time) OVER (PARTITION BY delivery_id) AND coalesce(length(delivery_status), 0) <= 20
