"""End-to-end jobs: the weekly batch, snapshot export, loads, catalog, merge."""
