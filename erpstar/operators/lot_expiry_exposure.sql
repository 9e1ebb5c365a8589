-- Movements on lots that expire within 365 days of 2026-12-15, per warehouse.
WITH -- @include _movements
, _lots AS (SELECT upper(rtrim(strip_accents(codice))) AS lot, upper(rtrim(strip_accents(codicearti))) AS art, datascad FROM lotti),
_hit AS (
  SELECT m.*, l.lot, l.datascad,
         row_number() OVER (PARTITION BY m.row_no ORDER BY
           (l.art IS NOT DISTINCT FROM upper(rtrim(strip_accents(m.codicearti)))) DESC, l.datascad NULLS LAST) AS place
  FROM (SELECT *, row_number() OVER () AS row_no FROM _mov) m
  JOIN _lots l ON upper(rtrim(strip_accents(m.lotto))) = l.lot
)
SELECT w_codice AS warehouse_code, w_descrizion AS warehouse_descr, count(DISTINCT lot) AS lots,
       count(*) AS movements, sum(loaded - unloaded) AS net_qty, min(datascad) AS first_expiry
FROM _hit WHERE place = 1 AND datascad BETWEEN DATE '2026-12-15' AND DATE '2027-12-15' GROUP BY ALL
