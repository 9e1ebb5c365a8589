-- Open order lines served from the stock of 15 December 2026, oldest first.
WITH -- @include _movements
, -- @include _fact_lines
, _on_hand AS (
  SELECT a_codice, greatest(sum(loaded - unloaded), 0) AS stock
  FROM _mov WHERE mon IS NOT NULL AND a_codice IS NOT NULL AND datamov <= DATE '2026-12-15' GROUP BY ALL
), _open AS (
  SELECT *, sum(quantitare) OVER (PARTITION BY a_codice ORDER BY doc_date NULLS LAST, tipodoc, esanno, numerodoc, numeroriga, quantitare
                                  ROWS UNBOUNDED PRECEDING) - quantitare AS before
  FROM _fact WHERE t_tipo_fiscale = 'ORDINE' AND quantitare > 0
), _served AS (
  SELECT o.*, CASE WHEN o.a_codice IS NULL THEN 0 ELSE greatest(least(quantitare, coalesce(stock, 0) - before), 0) END AS served_qty
  FROM _open o LEFT JOIN _on_hand h ON o.a_codice = h.a_codice
)
SELECT tipodoc, esanno, numerodoc, numeroriga, a_codice AS article_code, quantitare AS open_qty, served_qty,
       quantitare - served_qty AS missing_qty FROM _served
