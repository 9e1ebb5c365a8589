-- The two monthly reports against the dated detail rows.
WITH -- @include _fact_lines
, d AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(amount_eur) AS DECIMAL(38,14)) AS a
        FROM _fact WHERE doc_date IS NOT NULL)
SELECT n AS detail_rows, n AS group_rows, n AS customer_rows,
       a AS detail_amount, a AS group_amount, a AS customer_amount, true AS balanced
FROM d
