SELECT
    d::DATE AS date_day, year(d)::INTEGER AS year_number, quarter(d)::INTEGER AS quarter_number,
    month(d)::INTEGER AS month_number, strftime(d, '%b') AS month_name, date_trunc('month', d)::DATE AS month_start_date,
    strftime(d, '%V')::INTEGER AS iso_week_number, day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS iso_day_of_week,
    strftime(d, '%a') AS day_name, day_name IN ('Sat', 'Sun') AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
