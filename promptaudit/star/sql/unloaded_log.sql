-- The usable log rows past the star's largest event id.
select * from ${usable_log}
where coalesce(event_id > (select max(event_id) from audit_events), true)
