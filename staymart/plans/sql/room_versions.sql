-- Each room's snapshots replayed one at a time against its open version.
WITH RECURSIVE numbered AS (
    SELECT room_id, snapshot_date, nullif(room_type, '') AS room_type, bed_count,
           row_number() OVER (PARTITION BY room_id ORDER BY snapshot_date) AS n
    FROM room_snapshot
), replay AS (
    SELECT room_id, n, {'effective_date': snapshot_date, 'room_type': room_type, 'bed_count': bed_count} AS version
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.room_id, s.n,
           if(s.bed_count <> r.version.bed_count OR s.room_type <> r.version.room_type,
              {'effective_date': s.snapshot_date, 'room_type': s.room_type, 'bed_count': s.bed_count}, r.version)
    FROM replay r JOIN numbered s ON s.room_id = r.room_id AND s.n = r.n + 1
)
SELECT *, coalesce(lead(effective_date) OVER later - 1, DATE '9999-12-31') AS expiry_date,
       if(lead(effective_date) OVER later IS NULL, 'Y', 'N') AS current_flag
FROM (SELECT DISTINCT room_id, version.effective_date, version.room_type, version.bed_count FROM replay)
WINDOW later AS (PARTITION BY room_id ORDER BY effective_date)
