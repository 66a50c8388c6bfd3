WITH rows_once AS (
  SELECT DISTINCT * FROM statement_rows
), t AS (
  SELECT doc_id, page, row_no,
         trim(dt_vcto, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS d, trim(parc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS p, trim(vlr_final, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS v,
         trim(tot_divida, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS td, trim(vlr_lnc_pg, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS lp, trim(hist_financ, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS h
  FROM rows_once
), kept AS (
  SELECT * FROM t
  WHERE NOT (coalesce(d, '') = '' AND coalesce(p, '') = '' AND coalesce(v, '') = ''
             AND coalesce(td, '') = '' AND coalesce(lp, '') = '' AND coalesce(h, '') = '')
    AND NOT coalesce(starts_with(h, 'Continua'), false)
)
SELECT doc_id, page, row_no,
       CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS due_date,
       CASE WHEN regexp_full_match(p, '\d+/\d+') THEN CAST(split_part(p, '/', 1) AS INTEGER) END AS instalment,
       CASE WHEN regexp_full_match(p, '\d+/\d+') THEN CAST(split_part(p, '/', 2) AS INTEGER) END AS instalments,
       CASE WHEN regexp_full_match(v, '-?(\d{1,3}(\.\d{3})+|\d+)(,\d{1,2})?')
            THEN CAST(replace(replace(v, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount,
       regexp_extract(h, '^(\d+)', 1) AS code,
       trim(regexp_replace(h, '^\d+', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS description
FROM kept
WHERE regexp_extract(h, '^(\d+)', 1) = '101'
