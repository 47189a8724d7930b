"""Writers for the lake zones and keyed merges on plain files."""
