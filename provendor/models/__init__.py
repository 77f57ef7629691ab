"""Features, fitting and scoring for lead-time prediction, forecasting, risk classification and anomaly detection."""
