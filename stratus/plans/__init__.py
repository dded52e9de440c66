"""Multi-step plans: storage layouts, models and hourly ingest."""
