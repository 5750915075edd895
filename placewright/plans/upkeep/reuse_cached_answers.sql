WITH spelled AS (
    SELECT *, {{normalized_location}} AS spelling, {{is_new}} AS is_target FROM ref_location WHERE spelling <> ''
)
SELECT
    target.location_hash, donor.location_hash AS donor_hash, donor.enrichment_status, donor.place_id,
    donor.formatted_address, donor.latitude, donor.longitude, donor.last_update_dttm
FROM spelled AS target JOIN spelled AS donor USING (spelling)
WHERE target.is_target
  AND donor.enrichment_status = 'COMPLETE'
  AND donor.place_id IS NOT NULL
  AND donor.last_update_dttm >= {{run_time}} - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY target.location_hash ORDER BY donor.last_update_dttm DESC, donor_hash) = 1
