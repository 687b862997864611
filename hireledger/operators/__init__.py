"""DataFrame transformations that do not depend on the current time or write tables."""
