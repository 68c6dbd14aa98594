"""Output sinks: tables with idempotent writes, JSON records and the console."""
