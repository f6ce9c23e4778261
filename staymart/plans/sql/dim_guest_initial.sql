-- Without the surrogate key, whose assignment is open.
SELECT guest_id, concat(first_name, ' ', last_name) AS guest_full_name,
       nullif(state, '') AS state, nullif(country, '') AS country, nullif(region, '') AS region
FROM guest
