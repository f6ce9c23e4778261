-- The calendar of 2010 to 2025.
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, (dayofweek(d) + 1)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name,
       if(dayofweek(d) IN (0, 6), 'Y', 'N') AS is_weekend,
       coalesce(holiday, 'N') AS is_holiday,
       ((dayofyear(d) - 1) // 7 + 1)::INT AS week_of_year,
       last_day(d) AS last_day_of_month,
       festival_event
FROM generate_series(DATE '2010-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
-- The festivals of every year: month and day, name, holiday flag.
LEFT JOIN (VALUES
    ('01-01', 'New Year''s Day', 'Y'),
    ('01-15', 'Martin Luther King Jr. Day (US)', 'N'),
    ('02-14', 'Valentine''s Day', 'Y'),
    ('03-08', 'International Women''s Day', 'N'),
    ('03-17', 'St. Patrick''s Day', 'Y'),
    ('04-01', 'April Fool''s Day', 'Y'),
    ('04-22', 'Earth Day', 'N'),
    ('05-01', 'May Day / Labour Day', 'Y'),
    ('05-05', 'Cinco de Mayo', 'Y'),
    ('06-19', 'Juneteenth (US)', 'N'),
    ('07-01', 'Canada Day', 'Y'),
    ('07-04', 'Independence Day (US)', 'Y'),
    ('07-14', 'Bastille Day (France)', 'Y'),
    ('10-03', 'German Unity Day', 'N'),
    ('10-31', 'Halloween', 'Y'),
    ('11-01', 'All Saints'' Day', 'Y'),
    ('11-11', 'Veterans / Armistice Day', 'Y'),
    ('12-24', 'Christmas Eve', 'Y'),
    ('12-25', 'Christmas Day', 'Y'),
    ('12-26', 'Boxing Day', 'Y'),
    ('12-31', 'New Year''s Eve', 'Y')
) AS festivals(month_day, festival_event, holiday) ON month_day = strftime(d, '%m-%d')
