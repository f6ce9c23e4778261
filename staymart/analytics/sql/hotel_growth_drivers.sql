-- uses: room_facts
WITH years AS (
    SELECT hotel_id, year, sum(duration_days)::BIGINT AS room_nights, sum(amount)::DECIMAL(18, 2) AS room_revenue,
           (room_revenue * 100)::BIGINT / (nullif(room_nights, 0) * 100) AS avg_rate
    FROM room_facts GROUP BY hotel_id, year HAVING room_nights > 0
)
SELECT y.*, (y.room_revenue - earlier.room_revenue)::DECIMAL(18, 2) AS revenue_change,
       (y.room_nights - earlier.room_nights) * earlier.avg_rate AS volume_effect,
       (y.avg_rate - earlier.avg_rate) * y.room_nights AS rate_effect
FROM years y LEFT JOIN years earlier ON earlier.hotel_id = y.hotel_id AND earlier.year = y.year - 1
