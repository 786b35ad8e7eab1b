"""Sources and sinks: raw tables, raw extract text, and the warehouse in the catalog."""
