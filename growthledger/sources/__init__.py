"""Source table schemas, readers and business event definitions."""
