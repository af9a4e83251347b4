"""Sources and sinks: text folders, topics and keyed external stores."""
