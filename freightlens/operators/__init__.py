"""DataFrame transformations that implement the reports and their shared building blocks."""
