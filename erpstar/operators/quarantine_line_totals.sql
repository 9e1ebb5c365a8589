-- Monthly amounts with and without lines whose total is mistyped.
WITH -- @include _fact_lines
, _judged AS (SELECT *, coalesce(CAST(quantita AS DOUBLE) * prezzoun <> 0 AND abs(prezzotot) > 10 * abs(CAST(quantita AS DOUBLE) * prezzoun), false) AS suspect FROM _fact)
SELECT strftime(doc_date, '%Y-%m') AS doc_year_month, count(*) AS rows_count, count(*) FILTER (suspect) AS suspect_rows,
       sum(amount_eur) AS amount_eur, sum(amount_eur) FILTER (NOT suspect) AS clean_amount_eur
FROM _judged WHERE doc_date IS NOT NULL GROUP BY ALL
