SELECT * FROM {{catalog_match_counts}}
