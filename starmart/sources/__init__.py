"""Sources and sinks: table unloads, access logs, lead sheets, job logs, writers."""
