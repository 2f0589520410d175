"""Statistical models of fares: forecasts, risks, typical price curves and the weekday effect."""
