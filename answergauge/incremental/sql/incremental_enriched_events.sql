select * from {merged.enrich_events}
