-- uses: room_facts, dim_room_history
SELECT year, coalesce(v.room_type, 'Unknown') AS type_then, coalesce(nullif(f.room_type, ''), 'Unknown') AS type_now,
       count(*) AS stays, sum(duration_days)::BIGINT AS room_nights, sum(amount)::DECIMAL(18, 2) AS room_revenue
FROM room_facts f LEFT JOIN dim_room_history v ON v.room_id = f.room_id AND day BETWEEN effective_date AND expiry_date
GROUP BY ALL
