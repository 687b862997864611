"""Load jobs: SCD2 merges, full reloads, the SQL warehouse feed, and their nightly orchestration."""
