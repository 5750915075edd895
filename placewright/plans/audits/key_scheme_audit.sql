SELECT
    location_hash,
    upper(md5(location)) AS standard_hash,
    CASE WHEN location IS NULL THEN 'no_address'
         WHEN lower(location_hash) = md5(location) THEN 'md5_case'
         WHEN lower(location_hash) = sha256(location) THEN 'sha256'
         ELSE 'other' END AS scheme,
    CASE WHEN location IS NOT NULL THEN count(*) OVER (PARTITION BY location) END AS shared_by
FROM ref_location
QUALIFY location_hash IS DISTINCT FROM standard_hash
