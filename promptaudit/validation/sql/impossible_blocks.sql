select event_id, routing_decision, pii_detected
from audit_events
where routing_decision = 'BLOCKED' and pii_detected = 0
