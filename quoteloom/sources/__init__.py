"""Sources and sinks for quotes: the HTTP endpoint, CSV histories, topics and tables."""
