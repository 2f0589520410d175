"""DataFrame-to-DataFrame operators. Dates and thresholds are always passed as arguments."""
