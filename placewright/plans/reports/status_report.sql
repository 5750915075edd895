SELECT enrichment_status, count(*) AS locations FROM ref_location GROUP BY enrichment_status
