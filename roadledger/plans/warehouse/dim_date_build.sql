WITH years AS (SELECT year(unnest([departure_datetime, arrival_datetime])) AS year FROM trips),
days AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
),
holidays(day, name) AS (VALUES ('01-01', 'New Year'), ('05-01', 'Labour Day'), ('12-25', 'Christmas'))
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month_num, monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
       isodow(d) >= 6 AS is_weekend, name IS NOT NULL AS is_holiday, name AS holiday_name,
       quarter(d + INTERVAL 6 MONTH)::INT AS fiscal_quarter, year(d + INTERVAL 6 MONTH)::INT AS fiscal_year
FROM days LEFT JOIN holidays ON strftime(d, '%m-%d') = holidays.day
