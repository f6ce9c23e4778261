-- Every run that could load a line, of which the earlier one counts.
-- uses: dim_room_scd2
WITH rooms AS (
    SELECT room_id, hotel_id, price, snapshot_date AS run FROM room_snapshot WHERE snapshot_date = DATE '2024-12-31'
    UNION ALL SELECT room_id, hotel_id, price, DATE '2025-08-31' FROM room
)
SELECT booking_id, room_id, guest_id, hotel_id, strftime(checkin_date, '%Y%m%d')::BIGINT AS date_key,
       (SELECT max(effective_date) FROM dim_room_scd2 v WHERE v.room_id = d.room_id AND effective_date <= run)
           AS room_effective_date,
       duration_days, price AS room_price_per_night, (duration_days * price)::DECIMAL(12, 2) AS amount,
       run AS loaded_on
FROM booking_detail d JOIN booking b USING (booking_id) JOIN rooms USING (room_id)
WHERE year(checkin_date) BETWEEN 2010 AND 2025
  AND (year(run) = 2025 OR year(greatest(d.entered_at, b.entered_at)) < 2025)
  AND (guest_id IN (SELECT guest_id FROM guest_snapshot WHERE snapshot_date = DATE '2024-12-31')
       OR year(run) = 2025 AND guest_id IN (SELECT guest_id FROM guest))
  AND (hotel_id IN (SELECT hotel_id FROM hotel_snapshot WHERE snapshot_date = DATE '2024-12-31')
       OR year(run) = 2025 AND hotel_id IN (SELECT hotel_id FROM hotel))
QUALIFY row_number() OVER (PARTITION BY booking_id, room_id ORDER BY run) = 1
