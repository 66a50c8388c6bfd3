WITH latest AS (
  SELECT *
  FROM vehicle_models
  QUALIFY row_number() OVER (
    PARTITION BY codigo_modelo, codigo_ano
    ORDER BY try_strptime(trim(data_hora_atualizacao, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '%d/%m/%Y %H:%M:%S') DESC NULLS LAST,
             trim(modelo, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), modelo, trim(marca, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), ano) = 1
)
SELECT codigo_modelo, codigo_ano, codigo_marca, tipo_veiculo,
       trim(marca, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS marca, trim(modelo, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS modelo,
       CASE WHEN TRY_CAST(split_part(trim(codigo_ano, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '-', 1) AS INTEGER) = 32000 THEN 2000
            ELSE TRY_CAST(split_part(trim(codigo_ano, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '-', 1) AS INTEGER) END AS ano_modelo,
       TRY_CAST(split_part(trim(codigo_ano, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '-', 2) AS INTEGER) AS codigo_combustivel,
       CASE WHEN strpos(ano, ' ') > 0 THEN substr(ano, strpos(ano, ' ') + 1) END AS combustivel
FROM latest
