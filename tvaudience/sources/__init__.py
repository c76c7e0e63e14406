"""Topic dumps, the schema registry and topic sinks."""
