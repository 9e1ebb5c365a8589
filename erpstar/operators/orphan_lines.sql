-- Document lines with no header of the same key.
SELECT l.* FROM docrig l
WHERE NOT EXISTS (
  SELECT 1 FROM doctes h
  WHERE h.tipodoc IS NOT NULL AND rtrim(h.tipodoc) <> ''
    AND upper(rtrim(strip_accents(h.tipodoc))) = upper(rtrim(strip_accents(l.tipodoc)))
    AND upper(rtrim(strip_accents(h.esanno))) = upper(rtrim(strip_accents(l.esanno)))
    AND upper(rtrim(strip_accents(h.numerodoc))) = upper(rtrim(strip_accents(l.numerodoc))))
