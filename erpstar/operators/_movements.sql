-- Shared part: stock movements with the month number, article and warehouse
-- they refer to; undated ones have a null month.
_mov AS (
  SELECT m.*, a.codice AS a_codice, w.codice AS w_codice, w.descrizion AS w_descrizion,
         CASE WHEN datamov BETWEEN DATE '2015-01-01' AND DATE '2035-12-31'
              THEN year(datamov) * 12 + month(datamov) - 1 END AS mon,
         coalesce(quantita * qtacar, 0) AS loaded, coalesce(quantita * qtascar, 0) AS unloaded
  FROM magmov m
  LEFT JOIN magart a ON upper(rtrim(strip_accents(m.codicearti))) = upper(rtrim(strip_accents(a.codice)))
  LEFT JOIN magana w ON upper(rtrim(strip_accents(m.magazzino))) = upper(rtrim(strip_accents(w.codice)))
),
_months AS (
  SELECT w_codice, a_codice, unnest(range(first_mon, (SELECT max(mon) FROM _mov) + 1)) AS mon
  FROM (SELECT w_codice, a_codice, min(mon) AS first_mon FROM _mov WHERE mon IS NOT NULL GROUP BY ALL)
),
_stock AS (
  SELECT w_codice, a_codice, mon, load_qty, unload_qty,
         sum(load_qty - unload_qty) OVER (PARTITION BY w_codice, a_codice ORDER BY mon) AS closing_qty
  FROM (
    SELECT g.w_codice, g.a_codice, g.mon, coalesce(sum(m.loaded), 0) AS load_qty,
           coalesce(sum(m.unloaded), 0) AS unload_qty
    FROM _months g
    LEFT JOIN _mov m ON m.mon = g.mon AND m.w_codice IS NOT DISTINCT FROM g.w_codice
                    AND m.a_codice IS NOT DISTINCT FROM g.a_codice
    GROUP BY ALL)
)
