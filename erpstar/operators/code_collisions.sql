-- Natural keys of the master-data tables that collide ignoring case, accents and trailing spaces.
WITH keys AS (
  SELECT 'anagrafe' AS table_name, codice AS spelling, upper(rtrim(strip_accents(codice))) AS k FROM anagrafe
  UNION ALL SELECT 'magart', codice, upper(rtrim(strip_accents(codice))) FROM magart
  UNION ALL SELECT 'magana', codice, upper(rtrim(strip_accents(codice))) FROM magana
  UNION ALL SELECT 'caumag', codice, upper(rtrim(strip_accents(codice))) FROM caumag
  UNION ALL SELECT 'lotti', codicearti || '|' || codice,
                   upper(rtrim(strip_accents(codicearti))) || chr(0) || upper(rtrim(strip_accents(codice))) FROM lotti
  UNION ALL SELECT 'maggrp', codice, upper(rtrim(strip_accents(codice))) FROM maggrp
  UNION ALL SELECT 'magcls', codice, upper(rtrim(strip_accents(codice))) FROM magcls
)
SELECT table_name, list_sort(list(DISTINCT spelling)) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM keys GROUP BY table_name, k HAVING count(*) > 1
