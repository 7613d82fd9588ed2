"""DataFrame operators: version picks, merges, numbering and chunking, link resolution, balanced joins."""
