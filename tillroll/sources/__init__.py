"""Data sources and sinks: raw inputs, CSV files and warehouse tables."""
