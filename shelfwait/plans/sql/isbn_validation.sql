WITH entries AS (
    SELECT DISTINCT
        record_id,
        index_entry,
        upper(replace(regexp_extract(index_entry, '[0-9][0-9-]*[xX]?'), '-', '')) AS number
    FROM phrase_entry
    WHERE index_tag = 'i' AND index_entry IS NOT NULL
),
sums AS (
    SELECT
        *,
        if(length(number) = 13, left(number, 12), '978' || left(number, 9)) AS stem,
        list_sum([(ascii(stem[n]) - 48) * if(n % 2 = 0, 3, 1) FOR n IN range(1, 13)]) AS stem_sum,
        stem || (10 - stem_sum % 10) % 10 AS completed,
        list_sum([(strpos('0123456789X', number[n]) - 1) * (11 - n) FOR n IN range(1, 11)]) AS sum10
    FROM entries
)
SELECT
    record_id,
    index_entry,
    CASE
        WHEN NOT regexp_full_match(number, '97[89][0-9]{10}|[0-9]{9}[0-9X]') THEN 'malformed'
        WHEN if(length(number) = 13, number = completed, sum10 % 11 = 0) THEN 'valid'
        ELSE 'bad_check'
    END AS verdict,
    if(verdict = 'valid', completed, NULL) AS isbn13
FROM sums
