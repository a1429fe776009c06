"""Sources and sinks: stored tables, raw tweet and feed files, result stores."""
