"""Models fitted to ride and session data."""
