-- What is left of each day's receipts when the oldest stock leaves first.
WITH -- @include _movements
, _days AS (
  SELECT w_codice, a_codice, datamov, sum(greatest(loaded - unloaded, 0)) AS got, sum(greatest(unloaded - loaded, 0)) AS gone
  FROM _mov WHERE mon IS NOT NULL AND datamov <= DATE '2026-12-31' GROUP BY ALL
), _sums AS (
  SELECT *, sum(got) OVER (PARTITION BY w_codice, a_codice ORDER BY datamov) AS so_far,
         sum(gone) OVER (PARTITION BY w_codice, a_codice) AS issued FROM _days
)
SELECT w_codice AS warehouse_code, a_codice AS article_code, datamov AS receipt_date,
       least(got, so_far - issued) AS remaining_qty, DATE '2026-12-31' - datamov AS age_days
FROM _sums WHERE least(got, so_far - issued) > 0
UNION ALL
SELECT w_codice, a_codice, NULL, sum(got) - sum(gone), NULL FROM _days GROUP BY ALL HAVING sum(got) < sum(gone)
