"""Product catalog jobs: pricing, text fields and demand."""
