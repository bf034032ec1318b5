"""Sources and sinks: raw tables, landed snapshots, message feeds, JDBC and documents."""
