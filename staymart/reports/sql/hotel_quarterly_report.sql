-- uses: room_facts
WITH quarters AS (
    SELECT hotel_id, year, quarter, sum(amount) AS revenue, count(*) AS bookings, avg(lead_days) AS avg_lead_days
    FROM room_facts WHERE lead_days > 0 GROUP BY ALL
)
SELECT hotel_id, year, quarter, lag(year) OVER w AS previous_year,
       rank() OVER (PARTITION BY hotel_id, year ORDER BY revenue DESC)::INT AS quarter_rank,
       revenue::DECIMAL(18, 2) AS room_revenue,
       100 * (revenue - lag(revenue) OVER w)::DOUBLE / nullif(lag(revenue) OVER w, 0) AS revenue_yoy_pct,
       bookings, 100 * (bookings - lag(bookings) OVER w) / lag(bookings) OVER w AS volume_yoy_pct,
       avg_lead_days, avg_lead_days - lag(avg_lead_days, 1, 0) OVER w AS lead_change_days
FROM quarters WINDOW w AS (PARTITION BY hotel_id, quarter ORDER BY year)
