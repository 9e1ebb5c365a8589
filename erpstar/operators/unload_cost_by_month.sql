-- Cost of the unloads per warehouse and month at each article's last known cost.
WITH -- @include _movements
, _cost AS (
  SELECT a_codice, datamov, arg_max(ultcosto, (coalesce(id, -1), ultcosto)) AS cost
  FROM _mov WHERE mon IS NOT NULL AND a_codice IS NOT NULL AND ultcosto IS NOT NULL GROUP BY ALL
)
SELECT w_codice AS warehouse_code, strftime(m.datamov, '%Y-%m') AS year_month, count(*) AS unloads,
       count(*) FILTER (cost IS NULL) AS uncosted, coalesce(sum(CAST(unloaded AS DOUBLE) * cost), 0) AS unload_cost
FROM _mov m ASOF LEFT JOIN _cost c ON m.a_codice = c.a_codice AND m.datamov >= c.datamov
WHERE mon IS NOT NULL AND unloaded <> 0 GROUP BY ALL
