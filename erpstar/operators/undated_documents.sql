-- Headers dated outside the calendar or not at all, with their line counts.
WITH l AS (
  SELECT upper(rtrim(strip_accents(tipodoc))) AS k1, upper(rtrim(strip_accents(esanno))) AS k2,
         upper(rtrim(strip_accents(numerodoc))) AS k3, count(*) AS n
  FROM docrig GROUP BY 1, 2, 3
)
SELECT h.tipodoc, h.esanno, h.numerodoc, h.datadoc, CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM doctes h
LEFT JOIN l ON upper(rtrim(strip_accents(h.tipodoc))) = l.k1 AND upper(rtrim(strip_accents(h.esanno))) = l.k2
           AND upper(rtrim(strip_accents(h.numerodoc))) = l.k3
WHERE h.datadoc IS NULL OR h.datadoc < DATE '2015-01-01' OR h.datadoc > DATE '2035-12-31'
