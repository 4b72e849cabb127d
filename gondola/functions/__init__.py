"""Column functions: dates and validity, null defaults, fallbacks, charset decoding."""
