"""Sources and sinks: text files, the live feed, and incrementally loaded tables."""
