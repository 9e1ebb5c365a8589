-- Stock value per warehouse and month end at each article's last known cost.
WITH -- @include _movements
, _cost AS (
  SELECT a_codice, mon, arg_max(ultcosto, (datamov, coalesce(id, -1), ultcosto)) AS cost
  FROM _mov WHERE mon IS NOT NULL AND a_codice IS NOT NULL AND ultcosto IS NOT NULL GROUP BY ALL
)
SELECT w_codice AS warehouse_code, printf('%04d-%02d', s.mon // 12, s.mon % 12 + 1) AS year_month,
       count(*) FILTER (closing_qty <> 0) AS articles,
       count(*) FILTER (closing_qty <> 0 AND cost IS NULL) AS unvalued_articles,
       coalesce(sum(CAST(closing_qty AS DOUBLE) * cost), 0) AS stock_value
FROM _stock s ASOF LEFT JOIN _cost c ON s.a_codice = c.a_codice AND s.mon >= c.mon
WHERE s.a_codice IS NOT NULL GROUP BY ALL
