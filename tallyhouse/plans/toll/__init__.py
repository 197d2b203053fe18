"""Road toll traffic pipelines for daily batch files and the live message stream."""
