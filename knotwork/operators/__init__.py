"""DataFrame operators for lookup, search, one-hop expansion, patterns, reports and maintenance."""
