SELECT guest_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       upper(nullif(state, '')) AS state, upper(nullif(country, '')) AS country,
       coalesce(nullif(region, ''), 'N/A') AS region
FROM guest
