"""Sources and sinks: lakehouse folders, staged files, the raw zone and stored tables."""
