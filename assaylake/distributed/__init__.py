"""Domain-agnostic building blocks for operations that plain joins and windows would run in a single task."""
