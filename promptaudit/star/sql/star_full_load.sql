unpivot (
    select count(distinct department) filter (usable) as departments,
           count(distinct user_id) filter (usable) as users,
           count(*) filter (usable) as audit_events,
           coalesce(sum(len(pieces)) filter (usable), 0)::bigint as pii_events,
           count(*) filter (not usable) as quarantine
    from ${parsed_log}
) on columns(*) into name table_name value row_count
