-- Without the surrogate key, whose assignment is open.
-- uses: dim_room_initial
WITH stored AS (
    SELECT room_id, nullif(room_type, '') AS room_type, bed_count
    FROM room_snapshot WHERE snapshot_date = DATE '2024-12-31'
), closed AS (
    SELECT s.* FROM stored s JOIN dim_room_initial i USING (room_id)
    WHERE s.bed_count <> i.bed_count OR s.room_type <> i.room_type
), kept AS (
    SELECT * FROM stored ANTI JOIN closed USING (room_id)
)
SELECT room_id, DATE '2000-01-01' AS effective_date, room_type, bed_count,
       DATE '9999-12-31' AS expiry_date, 'Y' AS current_flag
FROM kept
UNION ALL
SELECT room_id, DATE '2000-01-01', room_type, bed_count, DATE '2025-08-30', 'N' FROM closed
UNION ALL
SELECT room_id, DATE '2025-08-31', room_type, bed_count, DATE '9999-12-31', 'Y'
FROM dim_room_initial ANTI JOIN kept USING (room_id)
