"""Historical analysis of the monthly loads: status histories, transitions and load audits."""
