select b.event_id as blocked_event_id, b.user_id, c.event_id as cleared_event_id,
       (epoch_us(c.event_timestamp) - epoch_us(b.event_timestamp)) / 1000000 as gap_seconds
from audit_events b join audit_events c
  on c.user_id = b.user_id and c.event_timestamp > b.event_timestamp
 and c.event_timestamp <= b.event_timestamp + interval 10 minutes
where b.routing_decision = 'BLOCKED' and c.routing_decision = 'CLEARED'
qualify row_number() over (partition by b.event_id order by c.event_timestamp, c.event_id) = 1
