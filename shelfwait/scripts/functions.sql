-- The rules of the reports, for staff SQL. Spark inlines these functions, so they cost what their
-- expressions do. To order by one, select it first.

CREATE OR REPLACE TEMPORARY FUNCTION record_key(record_type STRING, record_num BIGINT)
RETURNS STRING
COMMENT 'The key that staff search by, such as b1234567a; null if a part is missing.'
RETURN record_type || CAST(record_num AS STRING) || 'a';

CREATE OR REPLACE TEMPORARY FUNCTION record_number(staff_key STRING)
RETURNS BIGINT
COMMENT 'The record_num in a key such as b1234567a; null if the text is no key.'
RETURN try_cast(regexp_extract(staff_key, r'\A[a-z](-?[0-9]+)a\z') AS BIGINT);

CREATE OR REPLACE TEMPORARY FUNCTION strip_subfields(content STRING)
RETURNS STRING
COMMENT 'Trims outer spaces, then deletes subfield markers such as |a.'
RETURN regexp_replace(trim(content), r'\|[A-Za-z]', '');

CREATE OR REPLACE TEMPORARY FUNCTION calendar_age(moment TIMESTAMP_NTZ, report_date DATE)
RETURNS STRUCT<months: INT, days: INT>
COMMENT 'Whole months, and the whole age in rounded days, at midnight; negative for a later time.'
RETURN (
    SELECT named_struct(
        'months', direction * months,
        -- A year is worth 365.25 days and a month 30. Half a day rounds up.
        'days', direction * CAST(floor(
            months DIV 12 * 365.25 + months % 12 * 30 + borrowed_days + floor(seconds) / 86400 + 0.5
        ) AS INT)
    )
    FROM (
        SELECT
            direction,
            seconds,
            12 * (year(last_date) - year(first_date)) + month(last_date) - month(first_date)
                - if(seconds < 0, 1, 0) AS months,
            if(seconds < 0, day(last_day(first_date)), 0) AS borrowed_days
        FROM (
            SELECT
                direction,
                date(earlier) AS first_date,
                date(later) AS last_date,
                -- How much further into its month the later time lies.
                CAST(later - earlier AS DECIMAL(19, 6))
                    - 86400L * datediff(trunc(date(later), 'month'), trunc(date(earlier), 'month'))
                    AS seconds
            FROM (
                SELECT
                    CASE WHEN moment > report_date THEN -1 WHEN moment <= report_date THEN 1 END
                        AS direction,
                    least(moment, CAST(report_date AS TIMESTAMP_NTZ)) AS earlier,
                    greatest(moment, CAST(report_date AS TIMESTAMP_NTZ)) AS later
            )
        )
    )
);

CREATE OR REPLACE TEMPORARY FUNCTION age_months(moment TIMESTAMP_NTZ, report_date DATE)
RETURNS INT
COMMENT 'The whole months of the calendar age.'
RETURN calendar_age(moment, report_date).months;

CREATE OR REPLACE TEMPORARY FUNCTION age_days(moment TIMESTAMP_NTZ, report_date DATE)
RETURNS INT
COMMENT 'The calendar age in rounded days, by which the 90-day report goes.'
RETURN calendar_age(moment, report_date).days;
