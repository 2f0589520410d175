"""Column expressions for prices, dates, text, HTML, JSON and message formatting."""
