"""Sources and sinks: landing listings, CSV lines, the polling catalog, API responses,
broker messages and the stored tables."""
