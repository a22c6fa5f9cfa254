"""Column-level helpers: hashing, stand-in topics, text rules and the Porter stemmer."""
