"""Sources and sinks: raw tables, CSV landing, JDBC extract, the
versioned table store and staging loads."""
