select * from {enrich_events}
