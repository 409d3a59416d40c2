"""Data quality: row-level loan rules, declarative checks, quarantine, and audits of stored marts."""
