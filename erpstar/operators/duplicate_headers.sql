-- Header keys held by two or more headers.
WITH h AS (
  SELECT *, upper(rtrim(strip_accents(tipodoc))) AS k1, upper(rtrim(strip_accents(esanno))) AS k2,
         upper(rtrim(strip_accents(numerodoc))) AS k3
  FROM doctes WHERE tipodoc IS NOT NULL AND rtrim(tipodoc) <> ''
), g AS (
  SELECT k1, k2, k3, min(upper(rtrim(tipodoc))) AS tipodoc, min(upper(rtrim(esanno))) AS esanno,
         min(upper(rtrim(numerodoc))) AS numerodoc, CAST(count(*) AS BIGINT) AS copies,
         CAST(count(DISTINCT (tipodoc, esanno, numerodoc, datadoc, dataconseg, codicecf, valuta, cambio, eurocambio)) AS BIGINT) AS versions
  FROM h GROUP BY k1, k2, k3 HAVING count(*) > 1
), l AS (
  SELECT upper(rtrim(strip_accents(tipodoc))) AS k1, upper(rtrim(strip_accents(esanno))) AS k2,
         upper(rtrim(strip_accents(numerodoc))) AS k3, count(*) AS n
  FROM docrig GROUP BY 1, 2, 3
)
SELECT g.tipodoc, g.esanno, g.numerodoc, g.copies, g.versions, CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM g LEFT JOIN l USING (k1, k2, k3)
