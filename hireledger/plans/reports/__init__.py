"""Reports on open inventory, change history, placements and fees, and linked records."""
