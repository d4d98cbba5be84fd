"""Table writes: append, atomic replace, truncate and dated archives."""
