-- uses: all_facts
WITH stays AS (
    SELECT guest_id, count(DISTINCT booking_id) AS bookings, sum(duration_days) AS nights FROM room_facts GROUP BY ALL
), profiles AS (
    SELECT guest_id, coalesce(bookings, 0) AS bookings, coalesce(nights, 0)::BIGINT AS room_nights,
           count(DISTINCT hotel_id) AS hotels, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
           min(day) AS first_day, max(day) AS last_day
    FROM guest LEFT JOIN stays USING (guest_id) LEFT JOIN all_facts USING (guest_id)
    GROUP BY ALL
)
SELECT *, rank() OVER w AS revenue_rank,
       100 * (sum(revenue) OVER w)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM profiles WINDOW w AS (ORDER BY revenue DESC)
