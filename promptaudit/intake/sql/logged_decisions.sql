select id, user_id, log_action, pii_detected from request_logs
