"""Writers for reports, single ordered files and replaced output folders."""
