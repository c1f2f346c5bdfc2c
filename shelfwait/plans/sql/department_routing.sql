-- uses: bib_shelf_details
WITH facts AS (
    SELECT
        bib_record_id,
        bcode2,
        first_item_itype AS itype,
        bcode2 || '/' || first_item_itype AS kind,
        string_split(abbv_bib_locations, ',') AS prefixes,
        contains(translate(call_number, 'FICTON', 'ficton'), 'fiction') AS fiction,
        contains(translate(call_number, 'EASY', 'easy'), 'easy') AS easy
    FROM bib_shelf_details
    JOIN bib_record ON record_id = bib_record_id
),
proposals AS (
    SELECT
        bib_record_id,
        -- Shelving prefixes of the central departments.
        CASE
            WHEN list_has_any(prefixes, ['1p', '1f']) THEN 'pop'
            WHEN list_has_any(prefixes, ['2e', '2g', '2r', '2s', '2n', '3a', '3h', '3l', '3r'])
                THEN 'irf'
            WHEN list_has_any(prefixes, ['2t', '2k']) THEN 'tee'
            WHEN list_has_any(prefixes, ['1c', '1l']) THEN 'clc'
            WHEN list_has_any(prefixes, ['3c', '3g', '3e']) THEN 'gen'
            WHEN list_has_any(prefixes, ['2m']) THEN 'mag'
        END AS by_location,
        -- Material codes and item types of each department.
        CASE
            WHEN kind IN ('l/20', 'q/93') THEN 'out'
            WHEN (kind = 'a/0' AND fiction)
                OR bcode2 IN ('5', '7', 'h')
                OR kind IN ('i/70', 'g/100', 'g/101', 'j/77', 'q/90')
                OR (bcode2 = 'm' AND NOT easy) THEN 'pop'
            WHEN (itype = 0 AND NOT fiction) OR kind IN ('s/30', 'c/157', 'a/10') THEN 'irf'
            WHEN kind IN ('i/72', 'l/24', 's/32', 'q/92') THEN 'tee'
            WHEN itype = 2
                OR kind IN ('i/71', 'l/22', 's/31', 'j/78', 'c/159', 'q/91')
                OR (bcode2 = 'm' AND easy) THEN 'clc'
            WHEN kind = 'a/46' THEN 'gen'
        END AS by_material
    FROM facts
)
SELECT
    bib_record_id,
    coalesce(by_location, by_material, 'other') AS sort_to_sheet,
    CASE
        WHEN by_location IS NOT NULL THEN 'location'
        WHEN by_material IS NOT NULL THEN 'material'
        ELSE 'default'
    END AS routed_by
FROM proposals
