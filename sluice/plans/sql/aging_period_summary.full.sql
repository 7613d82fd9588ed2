-- Summary of each aging period over the whole aging-line table.
SELECT aging_period_id,
       count(*) AS lines,
       min(days_start) AS first_day,
       max(days_to) AS last_day,
       count_if(upper(trim(type)) = 'PAST') AS past_lines,
       max(last_update_date) AS last_change
FROM IDENTIFIER(:lines)
GROUP BY aging_period_id
