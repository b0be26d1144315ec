select row_number() over (order by event_id, place) as pii_event_id, event_id, pii_type,
       '[REDACTED]' as matched_text
from (
    select event_id, unnest(pieces) as pii_type, generate_subscripts(pieces, 1) as place
    from ${usable_log}
)
