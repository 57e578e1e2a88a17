"""Writers for reports, snapshots, versions and archives."""
