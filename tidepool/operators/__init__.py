"""DataFrame operators: ordered scans, top-k, means, changelogs, sequence matching, sketches."""
