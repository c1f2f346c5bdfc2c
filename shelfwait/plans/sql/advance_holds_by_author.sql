WITH title_holds AS (
    SELECT
        bib_property.best_author_norm,
        record_id,
        coalesce(cataloging_date_gmt > placed_gmt, true) AS early,
        cataloging_date_gmt::DATE - placed_gmt::DATE AS lead_days
    FROM holds
    JOIN bib_record USING (record_id)
    WHERE placed_gmt IS NOT NULL
)
SELECT
    best_author_norm,
    count(*) AS hold_count,
    count(*) FILTER (early) AS advance_holds,
    count(DISTINCT record_id) FILTER (early) AS advance_titles,
    (max(lead_days) FILTER (early))::INTEGER AS max_lead_days
FROM title_holds
WHERE best_author_norm <> ''
GROUP BY best_author_norm
HAVING advance_holds > 0
