WITH runs(run_time) AS (VALUES (TIMESTAMP '2026-05-15 02:00'), ('2026-06-15 02:00'), ('2026-07-01 02:00')),
moments(as_of) AS (VALUES (TIMESTAMP '2026-05-20'), ('2026-06-10'), ('2026-06-15 02:00'), ('2026-07-01 12:00')),
facts AS {{replayed_facts}}
SELECT as_of, as_of >= TIMESTAMP '2026-07-01 12:00' - INTERVAL 30 DAY AS available,
       if(available, (SELECT epoch(max(r.run_time))::BIGINT FROM runs r WHERE r.run_time <= as_of), NULL) AS batch_id,
       if(available, count(delivery_id), NULL) AS facts,
       if(available, sum(revenue)::DECIMAL(20, 2), NULL) AS total_revenue,
       if(available, max(date_key), NULL) AS max_date_key
FROM moments LEFT JOIN facts f ON f.run_time <= as_of
GROUP BY as_of
ORDER BY as_of
