"""End-to-end batch jobs: each reads its input, composes the operators and writes its outputs."""
