-- uses: hold_triage
WITH targets AS (SELECT record_id FROM hold_triage WHERE report IS NOT NULL),
titles AS (FROM targets UNION SELECT bib_record_id FROM hold_triage WHERE report IS NOT NULL),
children AS (SELECT child_record_id FROM record_link WHERE parent_record_id IN (FROM titles)),
patrons AS (SELECT patron_record_id FROM holds WHERE record_id IN (FROM targets)),
kept(table_name, record_id) AS (
    SELECT 'holds', record_id FROM holds WHERE record_id IN (FROM targets)
    UNION ALL SELECT 'record_metadata', id FROM record_metadata
        WHERE id IN (FROM titles UNION FROM children UNION FROM patrons)
    UNION ALL SELECT 'patron_record', record_id FROM patron_record WHERE record_id IN (FROM patrons)
    UNION ALL SELECT 'bib_record', record_id FROM bib_record WHERE record_id IN (FROM titles)
    UNION ALL SELECT 'item_record', record_id FROM item_record WHERE record_id IN (FROM children)
    UNION ALL SELECT 'record_link', parent_record_id FROM record_link
        WHERE parent_record_id IN (FROM titles)
    UNION ALL SELECT 'checkout', item_record_id FROM checkout
        WHERE item_record_id IN (FROM children)
    UNION ALL SELECT 'order_record', record_id FROM order_record WHERE record_id IN (FROM children)
    UNION ALL SELECT 'varfield', record_id FROM varfield WHERE record_id IN (FROM titles)
    UNION ALL SELECT 'phrase_entry', record_id FROM phrase_entry WHERE record_id IN (FROM titles)
)
SELECT table_name, record_id, count(*) AS row_count FROM kept GROUP BY ALL
