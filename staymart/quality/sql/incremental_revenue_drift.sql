-- uses: fact_booking_room_append, room_facts
SELECT s.hotel_id, (s.date_key // 10000)::INT AS year, sum(s.amount)::DECIMAL(18, 2) AS stored_amount,
       coalesce(sum(r.amount), 0)::DECIMAL(18, 2) AS rebuilt_amount,
       count(*) FILTER (s.amount <> r.amount) AS repriced_facts,
       coalesce(sum(s.amount - r.amount), 0)::DECIMAL(18, 2) AS repriced_gap,
       count(*) FILTER (r.amount IS NULL) AS stranded_facts,
       sum(if(r.amount IS NULL, s.amount, 0))::DECIMAL(18, 2) AS stranded_amount
FROM fact_booking_room_append s LEFT JOIN room_facts r USING (booking_id, room_id)
GROUP BY 1, 2
