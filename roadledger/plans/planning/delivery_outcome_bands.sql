WITH banded AS (
    SELECT date_trunc('month', scheduled_datetime)::DATE AS month, recipient_signature,
           date_diff('microsecond', scheduled_datetime, delivered_datetime) / 6e7 AS delay,
           CASE WHEN delivery_status IS DISTINCT FROM 'delivered' THEN 'undelivered' WHEN delay IS NULL THEN 'untimed'
                WHEN delay < -30 THEN 'early' WHEN delay <= 30 THEN 'on_time' WHEN delay < 60 THEN 'slightly_late'
                WHEN delay <= 180 THEN 'late' ELSE 'very_late' END AS band
    FROM deliveries
)
SELECT month, band, count(*) AS deliveries, count(*) FILTER (recipient_signature) AS signed,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM banded
GROUP BY 1, 2
