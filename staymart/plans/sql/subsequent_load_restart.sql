-- Dimensions change in attempt 1, facts in attempt 2, nothing in attempt 3.
-- uses: subsequent_load
WITH changes AS (
    SELECT ['dim_guest', 'dim_hotel', 'dim_room', 'dim_room', 'dim_facility',
            'fact_booking_room', 'fact_facility_booking'][step_no] AS table_name,
           if(step_no <= 5, 1, 2) AS changed_in, rows_before, rows_after, sum(rows_affected)::BIGINT AS rows_affected
    FROM subsequent_load GROUP BY ALL
)
SELECT attempt, table_name, if(attempt < changed_in, rows_before, rows_after) AS row_count,
       if(attempt = changed_in, rows_affected, 0) AS rows_changed
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM changes)
