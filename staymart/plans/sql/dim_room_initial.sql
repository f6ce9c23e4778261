-- Without the surrogate key, whose assignment is open.
SELECT room_id, nullif(room_type, '') AS room_type, bed_count,
       DATE '2000-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date, 'Y' AS current_flag
FROM room
