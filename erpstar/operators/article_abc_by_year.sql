-- Articles of each year in classes A, B and C by their share of the amount.
WITH -- @include _fact_lines
, _sold AS (SELECT year(doc_date) AS year_num, a_codice AS article_code, sum(amount_eur) AS amount_eur
            FROM _fact WHERE doc_date IS NOT NULL AND a_codice IS NOT NULL GROUP BY ALL),
_placed AS (
  SELECT year_num, article_code, sum(amount_eur) OVER (PARTITION BY year_num) AS total,
         coalesce(sum(amount_eur) OVER (PARTITION BY year_num ORDER BY amount_eur DESC, article_code
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM _sold WHERE amount_eur > 0)
SELECT s.year_num, s.article_code, s.amount_eur,
       CASE WHEN above < 0.80 * total THEN 'A' WHEN above < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class,
       a.classeabc AS stored_class
FROM _sold s LEFT JOIN _placed p USING (year_num, article_code) JOIN magart a ON a.codice = s.article_code
