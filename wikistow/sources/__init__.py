"""Sources and sinks: landed tables, archive store, snapshots, SQLite, the live API."""
