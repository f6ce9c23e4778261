-- Without the surrogate key, whose assignment is open.
SELECT hotel_id, nullif(city, '') AS city, nullif(region, '') AS region, nullif(state, '') AS state,
       nullif(country, '') AS country, nullif(postal_code, '') AS postal_code, rating,
       nullif(email, '') AS email, nullif(phone, '') AS phone
FROM hotel
