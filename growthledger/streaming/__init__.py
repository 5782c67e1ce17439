"""Reports maintained with Structured Streaming that stay exact regardless of how late data arrives."""
