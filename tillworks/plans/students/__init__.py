"""Student jobs: test scores and nested profiles."""
