"""Data sources and sinks: the wiki, input tables, the table store and the catalog."""
