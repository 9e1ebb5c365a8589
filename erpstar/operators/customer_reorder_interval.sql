-- Usual days between a customer's orders of an article, and those overdue on 15 December 2026.
WITH -- @include _fact_lines
, _order_days AS (
  SELECT DISTINCT c_codice, a_codice, c_descrizion, doc_date FROM _fact
  WHERE t_tipo_fiscale = 'ORDINE' AND c_codice IS NOT NULL AND a_codice IS NOT NULL AND doc_date <= DATE '2026-12-15'
), _gaps AS (
  SELECT *, doc_date - lag(doc_date) OVER (PARTITION BY c_codice, a_codice ORDER BY doc_date) AS gap FROM _order_days
)
SELECT c_codice AS customer_code, a_codice AS article_code, c_descrizion AS customer_name, count(*) AS order_days,
       median(gap) AS usual_days, max(doc_date) AS last_order, DATE '2026-12-15' - max(doc_date) AS days_since,
       DATE '2026-12-15' - max(doc_date) > median(gap) AS overdue
FROM _gaps GROUP BY ALL HAVING count(*) > 1
