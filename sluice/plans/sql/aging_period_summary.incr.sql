-- Recompute only the aging periods that a line changed since :since belongs to, or belonged to in
-- the table as it was (:before); keep the others as they were.
WITH changed AS (
  SELECT aging_period_line_id, aging_period_id FROM IDENTIFIER(:lines) WHERE last_update_date >= :since
),
touched AS (
  SELECT aging_period_id FROM changed
  UNION
  SELECT b.aging_period_id FROM IDENTIFIER(:before) b LEFT SEMI JOIN changed c ON b.aging_period_line_id = c.aging_period_line_id
),
fresh AS (
  SELECT l.aging_period_id,
         count(*) AS lines,
         min(l.days_start) AS first_day,
         max(l.days_to) AS last_day,
         count_if(upper(trim(l.type)) = 'PAST') AS past_lines,
         max(l.last_update_date) AS last_change
  FROM IDENTIFIER(:lines) l LEFT SEMI JOIN touched t ON l.aging_period_id <=> t.aging_period_id
  GROUP BY l.aging_period_id
)
SELECT * FROM fresh
UNION ALL
SELECT p.* FROM IDENTIFIER(:previous) p LEFT ANTI JOIN touched t ON p.aging_period_id <=> t.aging_period_id
