"""Writers for graph viewer files, paper file directories and job reports."""
