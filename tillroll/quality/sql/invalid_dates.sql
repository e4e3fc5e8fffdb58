-- The number of calendar rows with a year, month or day out of range.
SELECT count(*) FILTER (
    year NOT BETWEEN 2000 AND 2025 OR month NOT BETWEEN 1 AND 12 OR day NOT BETWEEN 1 AND 31
) AS invalid_dates
FROM dim_date
