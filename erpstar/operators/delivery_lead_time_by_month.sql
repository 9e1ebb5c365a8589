-- Per document month: lines with both dates and the least, average and greatest lead in days.
WITH -- @include _fact_lines
SELECT strftime(doc_date, '%Y-%m') AS doc_year_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(min(deliv_date - doc_date) AS INTEGER) AS min_lead_days,
       CAST(max(deliv_date - doc_date) AS INTEGER) AS max_lead_days,
       CAST(avg(deliv_date - doc_date) AS DOUBLE) AS avg_lead_days
FROM _fact WHERE doc_date IS NOT NULL AND deliv_date IS NOT NULL
GROUP BY 1
