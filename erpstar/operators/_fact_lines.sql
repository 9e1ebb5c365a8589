-- Shared part: document lines paired with their headers and matched to
-- the master rows they look up.  Codes compare upper-cased, without
-- accents and trailing spaces.
_hdr AS (
  SELECT upper(rtrim(strip_accents(tipodoc))) AS k1, upper(rtrim(strip_accents(esanno))) AS k2,
         upper(rtrim(strip_accents(numerodoc))) AS k3,
         datadoc, dataconseg, codicecf, valuta, cambio, eurocambio
  FROM doctes
  WHERE tipodoc IS NOT NULL AND rtrim(tipodoc) <> ''
),
_types AS (
  SELECT k, min(upper(rtrim(tipodoc))) AS tipodoc
  FROM (SELECT tipodoc, upper(rtrim(strip_accents(tipodoc))) AS k FROM doctes
        WHERE tipodoc IS NOT NULL AND rtrim(tipodoc) <> '')
  GROUP BY k
),
_tipodoc AS (
  SELECT k, tipodoc,
         CASE WHEN k IN ('OC','OF','OR','OX') THEN 'ORDINE' WHEN k IN ('FA','FB','FI') THEN 'FATTURA'
              WHEN k IN ('DD','DT') THEN 'DDT' ELSE 'ALTRO' END AS tipo_fiscale,
         CASE WHEN k IN ('OC','OF','OR','OX','DD','DT') THEN 'OUT' WHEN k IN ('AI','AF','NA') THEN 'IN'
              ELSE 'OTHER' END AS direction
  FROM _types
),
_fact AS (
  SELECT l.tipodoc, l.esanno, l.numerodoc, l.numeroriga, l.codicearti, l.magpartenz, l.magarrivo,
         l.lotto, l.quantita, l.quantitare, l.prezzoun, l.prezzotot, l.scontiv, l.aliiva,
         h.datadoc, h.dataconseg, h.codicecf, h.valuta, h.cambio, h.eurocambio,
         CASE WHEN h.datadoc BETWEEN DATE '2015-01-01' AND DATE '2035-12-31' THEN h.datadoc END AS doc_date,
         CASE WHEN h.dataconseg BETWEEN DATE '2015-01-01' AND DATE '2035-12-31' THEN h.dataconseg END AS deliv_date,
         CASE WHEN h.eurocambio IS NULL OR h.eurocambio = 0 THEN CAST(l.prezzotot AS DECIMAL(37,14))
              ELSE CAST(l.prezzotot AS DECIMAL(19,8)) * h.eurocambio END AS amount_eur,
         c.codice AS c_codice, c.descrizion AS c_descrizion, c.partiva AS c_partiva,
         c.codfiscale AS c_codfiscale, c.localita AS c_localita, c.prov AS c_prov,
         a.codice AS a_codice, a.descrizion AS a_descrizion, a.unmisura AS a_unmisura,
         a.gruppo AS a_gruppo, a.classe AS a_classe,
         g.codice AS g_codice, g.descrizion AS g_descrizion,
         s.codice AS s_codice, s.descrizion AS s_descrizion,
         w.codice AS w_codice, w.descrizion AS w_descrizion,
         t.tipodoc AS t_tipodoc, t.tipo_fiscale AS t_tipo_fiscale, t.direction AS t_direction
  FROM docrig l
  JOIN _hdr h ON upper(rtrim(strip_accents(l.tipodoc))) = h.k1
             AND upper(rtrim(strip_accents(l.esanno))) = h.k2
             AND upper(rtrim(strip_accents(l.numerodoc))) = h.k3
  LEFT JOIN anagrafe c ON upper(rtrim(strip_accents(h.codicecf))) = upper(rtrim(strip_accents(c.codice)))
  LEFT JOIN magart a ON upper(rtrim(strip_accents(l.codicearti))) = upper(rtrim(strip_accents(a.codice)))
  LEFT JOIN maggrp g ON upper(rtrim(strip_accents(a.gruppo))) = upper(rtrim(strip_accents(g.codice)))
  LEFT JOIN magcls s ON upper(rtrim(strip_accents(a.classe))) = upper(rtrim(strip_accents(s.codice)))
  LEFT JOIN magana w ON upper(rtrim(strip_accents(l.magpartenz))) = upper(rtrim(strip_accents(w.codice)))
  LEFT JOIN _tipodoc t ON upper(rtrim(strip_accents(l.tipodoc))) = t.k
)
