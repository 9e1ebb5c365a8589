-- Open order lines and quantity per document month and customer.
WITH -- @include _fact_lines
SELECT strftime(doc_date, '%Y-%m') AS doc_year_month, c_codice AS customer_code, c_descrizion AS customer_name,
       count(*) AS open_lines, sum(quantitare) AS open_qty
FROM _fact WHERE doc_date IS NOT NULL AND quantitare <> 0 AND t_tipo_fiscale = 'ORDINE'
GROUP BY ALL
