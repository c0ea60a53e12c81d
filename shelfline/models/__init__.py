"""Models trained on historical data: demand forecasting, stock-out risk and anomaly detection."""
