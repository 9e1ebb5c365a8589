-- The document lines with their declared columns.
SELECT tipodoc, esanno, numerodoc, numeroriga, codicearti, magpartenz, magarrivo, lotto,
       quantita, quantitare, prezzoun, prezzotot, scontiv, aliiva
FROM docrig
