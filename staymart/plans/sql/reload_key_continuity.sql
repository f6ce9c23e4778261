-- Without the surrogate key itself, whose assignment is open.
WITH members AS (
    SELECT 1 AS load_no, dimension, natural_id
    FROM (SELECT 'guest' AS dimension, guest_id AS natural_id, snapshot_date FROM guest_snapshot
          UNION ALL SELECT 'hotel', hotel_id, snapshot_date FROM hotel_snapshot
          UNION ALL SELECT 'room', room_id, snapshot_date FROM room_snapshot
          UNION ALL SELECT 'facility', service_id, snapshot_date FROM service_snapshot)
    WHERE snapshot_date = DATE '2024-12-31'
    UNION ALL SELECT 2, 'guest', guest_id FROM guest
    UNION ALL SELECT 2, 'hotel', hotel_id FROM hotel
    UNION ALL SELECT 2, 'room', room_id FROM room
    UNION ALL SELECT 2, 'facility', service_id FROM service
)
SELECT *, rank() OVER by_load AS first_key, count(*) OVER by_load AS last_key
FROM members WINDOW by_load AS (PARTITION BY dimension ORDER BY load_no)
