"""Sources and sinks: nested JSON documents, staged CSV objects, CSV staging folders
and JDBC relations."""
