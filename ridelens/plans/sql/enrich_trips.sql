WITH enriched AS (__ENRICHED_TRIPS__)
SELECT * FROM enriched
