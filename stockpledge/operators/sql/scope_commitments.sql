-- Commitments the report judges: report reasons, domestic plant, recent start
-- year, exactly three underscores in the note.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_from, '[0-9]{8}') THEN try_strptime(date_from, '%Y%m%d')::DATE END AS start_date,
           CASE WHEN regexp_full_match(date_to, '[0-9]{8}') THEN try_strptime(date_to, '%Y%m%d')::DATE END AS end_date
    FROM commitments
)
SELECT *, CAST(year(start_date) AS INTEGER) AS start_year
FROM dated
WHERE reason_code IN (90003, 90005, 90012, 90013, 90019)
  AND starts_with(plant, 'A')
  AND year(start_date) >= year(DATE '{as_of}') - 2
  AND length(note) - length(replace(note, '_', '')) = 3
