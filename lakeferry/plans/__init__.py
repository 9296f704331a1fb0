"""Reports: run history, replica against source, the append target, the file drop and the configuration."""
