"""Sources and sinks: input tables, raw JSON loads and the warehouse tables."""
