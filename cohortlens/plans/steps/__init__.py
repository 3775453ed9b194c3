"""Pipeline steps exposed as standalone jobs, for inspecting or reusing a single stage."""
