"""Jobs that read warehouse tables, apply operators, and persist results, models and metrics."""
