"""Models trained on audit data: PII detection, risk, forecasting, segmentation and topics."""
