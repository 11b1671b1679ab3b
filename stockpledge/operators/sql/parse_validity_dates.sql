-- Start and end dates read from exactly eight digits naming a real day; start year.
SELECT commitment_id, date_from, date_to,
       CASE WHEN regexp_full_match(date_from, '[0-9]{8}') THEN try_strptime(date_from, '%Y%m%d')::DATE END AS start_date,
       CASE WHEN regexp_full_match(date_to, '[0-9]{8}') THEN try_strptime(date_to, '%Y%m%d')::DATE END AS end_date,
       CAST(year(CASE WHEN regexp_full_match(date_from, '[0-9]{8}')
                      THEN try_strptime(date_from, '%Y%m%d')::DATE END) AS INTEGER) AS start_year
FROM commitments
