"""Jobs that process network assets and their geometry."""
