"""Data profiling for loan files: column profiles, key and type audits, and exploratory analysis."""
