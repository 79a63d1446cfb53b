"""Data sources and sinks: the topic, stored tables and the shared working directory."""
