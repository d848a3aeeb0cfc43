"""The batch jobs driven by Structured Streaming over a landing folder."""
