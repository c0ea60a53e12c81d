"""DataFrame transformations that perform no I/O and do not depend on the current time."""
