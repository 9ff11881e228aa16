"""Column functions: Java-compatible string helpers, JSON field decoding, time keys."""
