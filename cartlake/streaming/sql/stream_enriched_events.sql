SELECT * FROM {{enrich_events}}
