"""End-to-end jobs that read, compute once and write several outputs."""
