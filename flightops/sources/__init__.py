"""Reading, laying out and publishing the airline tables."""
