-- uses: calendar_daily_revenue
SELECT full_date, festival_event, is_holiday, room_facts AS checkins, total_revenue AS revenue, ordinary_revenue,
       100 * (total_revenue - ordinary_revenue) / nullif(ordinary_revenue, 0) AS uplift_pct
FROM calendar_daily_revenue
JOIN (SELECT year, month, sum(total_revenue)::DOUBLE / count(*) AS ordinary_revenue
      FROM calendar_daily_revenue WHERE festival_event IS NULL GROUP BY ALL) USING (year, month)
WHERE festival_event IS NOT NULL
