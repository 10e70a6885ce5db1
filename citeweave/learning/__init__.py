"""Models trained on the paper dataset. Those that grow with the data are tables, not objects."""
