"""Sources and sinks: table folders, snapshots, audit logs, staging and targets."""
