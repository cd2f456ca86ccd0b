"""End-to-end pipelines that read input files, apply operators and models, and write the results."""
