-- Both facts in one table.
-- uses: room_facts, facility_facts
SELECT 'room' AS revenue_kind, guest_id, hotel_id, day, year, amount, amount AS room_amount, 0 AS facility_amount
FROM room_facts
UNION ALL
SELECT 'facility', guest_id, hotel_id, day, year, amount, 0, amount
FROM facility_facts
