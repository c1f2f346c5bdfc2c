SELECT
    code AS location_code,
    branch_code_num,
    CAST(is_public AS INTEGER) AS is_public,
    rank() OVER (ORDER BY branch_code_num) AS sort_rank
FROM branch_location
WHERE branch_code_num IS NOT NULL AND branch_name IS NOT NULL
