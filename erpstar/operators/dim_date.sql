-- One row per day from 2015-01-01 to 2035-12-31.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year_num, CAST(month(d) AS TINYINT) AS month_num,
       CAST(day(d) AS TINYINT) AS day_num, strftime(d, '%Y-%m') AS year_month,
       CAST(quarter(d) AS TINYINT) AS quarter_num, CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week,
       dayname(d) AS day_name, monthname(d) AS month_name,
       CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2035-12-31', INTERVAL 1 DAY)) AS d)
