"""Column expressions for text processing, log parsing, calendar features and anomaly explanations."""
