-- Stock without an unload for six months before 15 December 2026, and its value.
WITH -- @include _movements
, _past AS (SELECT * FROM _mov WHERE mon IS NOT NULL AND a_codice IS NOT NULL AND datamov <= DATE '2026-12-15'),
_cost AS (
  SELECT a_codice, arg_max(ultcosto, (datamov, coalesce(id, -1), ultcosto)) AS cost FROM _past WHERE ultcosto IS NOT NULL GROUP BY ALL
)
SELECT w_codice AS warehouse_code, a_codice AS article_code, a.descrizion AS article_descr,
       sum(loaded - unloaded) AS stock_qty, max(datamov) FILTER (unloaded > 0) AS last_unload,
       any_value(cost) AS unit_cost, CAST(sum(loaded - unloaded) AS DOUBLE) * any_value(cost) AS stock_value
FROM _past JOIN magart a ON a_codice = a.codice LEFT JOIN _cost USING (a_codice)
GROUP BY w_codice, a_codice, a.descrizion
HAVING stock_qty > 0 AND (last_unload IS NULL OR last_unload <= DATE '2026-06-15')
