SELECT LocationID AS id, Borough, Zone, service_zone FROM zone_lookup
