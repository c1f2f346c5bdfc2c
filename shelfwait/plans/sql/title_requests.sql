-- The different pairs of a patron and a title that they hold.
SELECT DISTINCT patron_record_id, record_id
FROM holds
SEMI JOIN bib_record USING (record_id)
WHERE patron_record_id IS NOT NULL
