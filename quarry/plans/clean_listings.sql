WITH latest AS (
  SELECT *, trim(link, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS unit
  FROM listing_snapshots
  QUALIFY row_number() OVER (PARTITION BY trim(link, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))
                             ORDER BY datetime_update DESC, price ASC NULLS LAST, project_id, page) = 1
), parsed AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^(?:da\s+)?(\d+)\s*(?:/mese)?$', 1), '') AS BIGINT) AS amount,
         trim(contract, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS c
  FROM latest
)
SELECT unit AS link, project_id, c AS contract,
       trim(neighborhood, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS neighborhood, trim(drill_down, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS microzone,
       lower(trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS property_type,
       TRY_CAST(replace(nullif(regexp_extract(trim(surface, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^(\d+(?:[.,]\d+)?)\s*m²$', 1), ''), ',', '.') AS DOUBLE) AS surface,
       CAST(CASE WHEN c = 'sale' THEN amount END AS DOUBLE) AS price,
       CAST(CASE WHEN c = 'rent' THEN amount END AS DOUBLE) AS rent_value,
       coalesce(contains(lower(ads_title), 'all''asta'), false) AS in_auction,
       CASE WHEN amount > 0 THEN 'priced' ELSE 'on_request' END AS class_pricing,
       datetime_update AS last_seen
FROM parsed
