select * from pii_events where event_id not in (select event_id from audit_events)
