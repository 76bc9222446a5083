"""The daily transform, the warehouse load, the check run and the named jobs."""
