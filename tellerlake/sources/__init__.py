"""Data sources and sinks: tables, message streams, landing zones and stores."""
