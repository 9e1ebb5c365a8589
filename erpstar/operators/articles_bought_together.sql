-- Sets of two or three articles on at least one document in 200.
WITH -- @include _fact_lines
, _items AS (
  SELECT DISTINCT upper(rtrim(strip_accents(tipodoc))) || '/' || upper(rtrim(strip_accents(esanno))) || '/' || upper(rtrim(strip_accents(numerodoc))) AS doc,
         a_codice AS a FROM _fact WHERE a_codice IS NOT NULL
), _n AS (SELECT count(DISTINCT doc) AS n FROM _items),
_one AS (SELECT a, count(*) / any_value(n) AS share FROM _items, _n GROUP BY a HAVING count(*) * 200 >= any_value(n)),
_kept AS (SELECT * FROM _items SEMI JOIN _one USING (a))
SELECT [x.a, y.a] AS articles, count(*) AS documents, count(*) / any_value(n) / any_value(ox.share * oy.share) AS lift
FROM _n, _kept x JOIN _kept y ON x.doc = y.doc AND x.a < y.a JOIN _one ox ON ox.a = x.a JOIN _one oy ON oy.a = y.a
GROUP BY x.a, y.a HAVING count(*) * 200 >= any_value(n)
UNION ALL
SELECT [x.a, y.a, z.a], count(*), count(*) / any_value(n) / any_value(ox.share * oy.share * oz.share)
FROM _n, _kept x JOIN _kept y ON x.doc = y.doc AND x.a < y.a JOIN _kept z ON y.doc = z.doc AND y.a < z.a
JOIN _one ox ON ox.a = x.a JOIN _one oy ON oy.a = y.a JOIN _one oz ON oz.a = z.a
GROUP BY x.a, y.a, z.a HAVING count(*) * 200 >= any_value(n)
