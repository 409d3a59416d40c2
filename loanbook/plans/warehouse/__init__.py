"""Star schema models and the jobs that build, incrementally load, validate and report on them."""
