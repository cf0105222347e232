"""Read-only reports on the store, alongside the reference SQL that defines each result."""
