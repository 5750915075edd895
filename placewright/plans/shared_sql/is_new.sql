enrichment_enabled IS TRUE AND coalesce(enrichment_status, '') = ''
