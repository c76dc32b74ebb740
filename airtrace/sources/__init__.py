"""Sources and sinks: raw reading files, hourly snapshot folders and store, manifests, JDBC and tables."""
