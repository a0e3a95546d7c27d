"""Table schemas and readers, live sources, and sinks in the shared work folder."""
