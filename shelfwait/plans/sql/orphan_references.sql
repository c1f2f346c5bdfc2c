WITH names(reference_name, target) AS (
    VALUES
        ('hold_record', 'record'), ('hold_patron', 'patron'), ('hold_pickup', 'location'),
        ('link_parent', 'record'), ('link_item', 'item'), ('link_order', 'order'),
        ('checkout_item', 'item'), ('varfield_record', 'record'), ('phrase_record', 'record'),
        ('bib_metadata', 'record'), ('bib_material', 'material')
),
referring(name, value) AS (
    SELECT 'hold_record', record_id::VARCHAR FROM holds
    UNION ALL SELECT 'hold_patron', patron_record_id FROM holds
    UNION ALL SELECT 'hold_pickup', pickup_location_code FROM holds
    UNION ALL SELECT 'link_parent', parent_record_id FROM record_link
    UNION ALL SELECT 'link_item', child_record_id FROM record_link
        WHERE link_type IN ('bib_item', 'volume_item')
    UNION ALL SELECT 'link_order', child_record_id FROM record_link WHERE link_type = 'bib_order'
    UNION ALL SELECT 'checkout_item', item_record_id FROM checkout
    UNION ALL SELECT 'varfield_record', record_id FROM varfield
    UNION ALL SELECT 'phrase_record', record_id FROM phrase_entry
    UNION ALL SELECT 'bib_metadata', record_id FROM bib_record
    UNION ALL SELECT 'bib_material', bcode2 FROM bib_record
),
present(kind, found) AS (
    SELECT 'record', id::VARCHAR FROM record_metadata
    UNION ALL SELECT 'patron', record_id FROM patron_record
    UNION ALL SELECT 'location', code FROM branch_location
    UNION ALL SELECT 'item', record_id FROM item_record
    UNION ALL SELECT 'order', record_id FROM order_record
    UNION ALL SELECT 'material', code FROM material_property
)
SELECT
    reference_name,
    count(name) AS checked_rows,
    count(name) - count(value) AS null_rows,
    count(value) - count(found) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NULL) AS orphan_values
FROM names
LEFT JOIN referring ON name = reference_name
LEFT JOIN present ON kind = target AND found = value
GROUP BY reference_name
