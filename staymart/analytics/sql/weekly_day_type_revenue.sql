-- uses: calendar_daily_revenue
SELECT year, week_of_year,
       CASE WHEN is_holiday = 'Y' THEN 'holiday' WHEN is_weekend = 'Y' THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*)::INT AS day_count, sum(room_revenue)::DECIMAL(18, 2) AS room_revenue,
       sum(facility_revenue)::DECIMAL(18, 2) AS facility_revenue,
       sum(total_revenue)::DOUBLE / count(*) AS revenue_per_day
FROM calendar_daily_revenue GROUP BY ALL
