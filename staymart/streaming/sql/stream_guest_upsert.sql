-- Without the surrogate key, whose assignment is open.
SELECT guest_id, concat(first_name, ' ', last_name) AS guest_full_name, upper(nullif(state, '')) AS state,
       upper(nullif(country, '')) AS country, coalesce(nullif(region, ''), 'N/A') AS region,
       min(snapshot_date) OVER (PARTITION BY guest_id) AS first_seen, snapshot_date AS last_seen
FROM guest_snapshot
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY guest_id)
