"""Table definitions: columns, types, defaults, keys and check constraints."""
