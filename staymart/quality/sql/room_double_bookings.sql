-- Every night of every line, paired with the other lines that hold it.
WITH nights AS (
    SELECT booking_id, room_id, checkin_date::DATE AS checkin_day,
           checkin_date::DATE + unnest(range(duration_days))::INT AS night
    FROM (SELECT DISTINCT * FROM booking_detail)
)
SELECT a.booking_id, room_id, a.checkin_day, count(DISTINCT b.booking_id) AS clashing_lines,
       count(DISTINCT night) AS shared_nights
FROM nights a JOIN nights b USING (room_id, night)
WHERE a.booking_id <> b.booking_id GROUP BY ALL
