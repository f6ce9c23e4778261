-- Without the surrogate key, whose assignment is open.
-- uses: room_versions
SELECT * REPLACE (
    if(effective_date = (SELECT min(snapshot_date) FROM room_snapshot), DATE '2000-01-01', effective_date)
    AS effective_date)
FROM room_versions
