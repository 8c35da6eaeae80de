WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, Dropoff_Borough, Pickup_Zone FROM enriched
WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'
