"""The month-end close: all four jobs behind one restartable entry point."""
