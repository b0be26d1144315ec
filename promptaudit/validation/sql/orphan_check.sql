select * from audit_events where user_id not in (select user_id from users)
