-- Without the surrogate key, whose assignment is open.
-- uses: dim_hotel_initial
WITH stored AS (
    SELECT hotel_id, nullif(city, '') AS city, nullif(region, '') AS region, nullif(state, '') AS state,
           nullif(country, '') AS country, nullif(postal_code, '') AS postal_code, rating,
           nullif(email, '') AS email, nullif(phone, '') AS phone
    FROM hotel_snapshot WHERE snapshot_date = DATE '2024-12-31'
), updated AS (
    SELECT s.* REPLACE (i.rating AS rating, i.email AS email, i.phone AS phone)
    FROM stored s JOIN dim_hotel_initial i USING (hotel_id)
    WHERE coalesce(s.rating, -1) <> coalesce(i.rating, -1) OR s.email <> i.email OR s.phone <> i.phone
)
SELECT *, 'update' AS action FROM updated
UNION ALL SELECT *, 'keep' FROM stored ANTI JOIN updated USING (hotel_id)
UNION ALL SELECT *, 'insert' FROM dim_hotel_initial ANTI JOIN stored USING (hotel_id)
