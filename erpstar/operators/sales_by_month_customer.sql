-- Lines, quantity and euro amount per calendar month and customer.
WITH -- @include _fact_lines
SELECT CAST(year(doc_date) AS SMALLINT) AS year_num, CAST(month(doc_date) AS TINYINT) AS month_num,
       strftime(doc_date, '%Y-%m') AS doc_year_month,
       c_codice AS customer_code, c_descrizion AS customer_name, c_partiva AS partita_iva,
       c_codfiscale AS codice_fiscale, c_localita AS localita, c_prov AS provincia,
       CAST(count(*) AS BIGINT) AS rows_count, CAST(sum(quantita) AS DECIMAL(28,6)) AS qty_total,
       CAST(sum(amount_eur) AS DECIMAL(38,14)) AS amount_eur
FROM _fact WHERE doc_date IS NOT NULL
GROUP BY ALL
