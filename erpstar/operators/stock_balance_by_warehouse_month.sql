-- Loads, unloads and running stock per warehouse, article and month.
WITH -- @include _movements
SELECT w_codice AS warehouse_code, a_codice AS article_code,
       printf('%04d-%02d', mon // 12, mon % 12 + 1) AS year_month, load_qty, unload_qty, closing_qty
FROM _stock
