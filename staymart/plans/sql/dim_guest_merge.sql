-- Without the surrogate key, whose assignment is open.
-- uses: cleansed_guest
WITH stored AS (
    SELECT guest_id, concat(first_name, ' ', last_name) AS guest_full_name,
           nullif(state, '') AS state, nullif(country, '') AS country, nullif(region, '') AS region
    FROM guest_snapshot WHERE snapshot_date = DATE '2024-12-31'
), incoming AS (
    SELECT guest_id, concat(first_name, ' ', last_name) AS guest_full_name, state, country, region FROM cleansed_guest
), updated AS (
    SELECT i.* FROM incoming i JOIN stored s USING (guest_id)
    WHERE [i.guest_full_name, coalesce(i.state, ' '), coalesce(i.country, ' '), coalesce(i.region, ' ')]
       <> [s.guest_full_name, coalesce(s.state, ' '), coalesce(s.country, ' '), coalesce(s.region, ' ')]
)
SELECT *, 'update' AS action FROM updated
UNION ALL SELECT *, 'keep' FROM stored ANTI JOIN updated USING (guest_id)
UNION ALL SELECT *, 'insert' FROM incoming ANTI JOIN stored USING (guest_id)
