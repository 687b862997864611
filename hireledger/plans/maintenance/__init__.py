"""History table maintenance: archiving, purging, migration, rollback and repair."""
