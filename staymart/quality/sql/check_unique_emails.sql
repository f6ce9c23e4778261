SELECT table_name, email, count(*) AS holders, min(id) AS lowest_id, max(id) AS highest_id
FROM (SELECT 'guest' AS table_name, guest_id AS id, email FROM guest
      UNION ALL SELECT 'hotel', hotel_id, email FROM hotel)
WHERE email <> '' GROUP BY ALL HAVING holders > 1
