SELECT period, count(*) AS deliveries, quantile_cont(minutes::DOUBLE, 0.5) AS p50_minutes,
       quantile_cont(minutes::DOUBLE, 0.9) AS p90_minutes, quantile_cont(minutes::DOUBLE, 0.99) AS p99_minutes
FROM (SELECT minutes, unnest([strftime(arrival_datetime, '%Y-%m'), 'all']) AS period FROM {{valid_deliveries}})
GROUP BY 1
