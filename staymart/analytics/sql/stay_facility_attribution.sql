-- uses: room_facts, facility_facts
WITH given AS (
    SELECT booking_id, room_id, u.amount
    FROM facility_facts u JOIN room_facts s USING (guest_id, hotel_id)
    WHERE u.day BETWEEN s.day AND s.day + duration_days
    QUALIFY row_number() OVER (PARTITION BY guest_id, service_id, u.day ORDER BY s.day DESC, booking_id, room_id) = 1
)
SELECT booking_id, room_id, guest_id, hotel_id, s.amount AS room_amount, count(g.amount) AS facility_uses,
       coalesce(sum(g.amount), 0)::DECIMAL(18, 2) AS facility_amount
FROM room_facts s LEFT JOIN given g USING (booking_id, room_id)
GROUP BY ALL
