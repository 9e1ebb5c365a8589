-- One flat row per document-line fact row with its dimension attributes.
WITH -- @include _fact_lines
SELECT tipodoc, esanno, numerodoc, numeroriga, doc_date,
       CAST(year(doc_date) AS SMALLINT) AS doc_year, CAST(month(doc_date) AS TINYINT) AS doc_month,
       strftime(doc_date, '%Y-%m') AS doc_year_month, deliv_date,
       strftime(deliv_date, '%Y-%m') AS deliv_year_month,
       c_codice AS customer_code, c_descrizion AS customer_name, c_partiva AS customer_piva,
       c_localita AS customer_city, c_prov AS customer_prov,
       a_codice AS article_code, a_descrizion AS article_descr, a_unmisura AS article_um,
       a_gruppo AS article_group_code, a_classe AS article_class_code,
       g_descrizion AS article_group_descr, s_descrizion AS article_class_descr,
       w_codice AS warehouse_code, w_descrizion AS warehouse_descr,
       t_tipodoc AS tipodoc_code, t_tipo_fiscale AS tipodoc_tipo_fiscale, t_direction AS tipodoc_direction,
       quantita, quantitare, prezzoun, prezzotot, scontiv, aliiva, valuta, cambio, eurocambio, amount_eur
FROM _fact
