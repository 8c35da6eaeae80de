WITH enriched AS (__ENRICHED_TRIPS__)
SELECT CAST(count(*) AS BIGINT) AS row_count FROM enriched
