"""Statistical models over the daily history: forecasts, co-movement, segments and anomalies."""
