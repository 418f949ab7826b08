"""Tables updated incrementally with Structured Streaming."""
