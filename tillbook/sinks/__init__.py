"""Output sinks: the shared scratch folder, stored tables and the published warehouse."""
