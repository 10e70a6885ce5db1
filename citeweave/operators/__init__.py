"""Table and graph operators, implemented as DataFrame transformations."""
